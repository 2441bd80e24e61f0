"""A fastText-style quality classifier using subword embeddings (Joulin et al., 2017).

Words, word bigrams and character n-grams are hashed into one embedding table. A word vector is the
mean of the word's own embedding and those of its n-grams. A document vector is the mean over its
words, its bigrams and an end-of-text token. A softmax layer on that vector predicts the class. Case
and punctuation are preserved because they are strong quality signals.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakewatch.llm.labelling import sample_labelled_documents
from stakewatch.llm.words import extend_hashes, hash_words, iter_slices, split_words
from stakewatch.operators.lineage import materialized
from stakewatch.sources.records import from_records

THRESHOLD = 0.3
SAMPLE_ROWS = 8_000
SAMPLE_BYTES = 20 * 2**20
BUCKET_BITS = 18
DIMENSIONS = 8
EPOCHS = 6
# Small samples get extra epochs so that training runs for roughly this many steps.
MIN_STEPS = 12_000
LEARNING_RATE = 0.05
NGRAM_LENGTHS = range(2, 5)

# Two buckets are reserved: one for the end-of-text token, whose weight in the mean encodes text
# length, and one for all repeated-word bigrams, most of which are too rare to learn individually.
_END, _STUTTER = 0, 1
# Each embedding contributes little to the mean, so its learning rate far exceeds the output layer's.
_EMBEDDING_LR_SCALE = 200.0


class QualityModel(NamedTuple):
    """The embedding table, and the softmax layer's weights and biases for the two classes."""

    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray


class _Features(NamedTuple):
    """A batch's vocabulary ids, subword buckets per id, and bigram and end-of-text buckets."""

    word_row: np.ndarray
    word_entry: np.ndarray
    subword_entry: np.ndarray
    subword_bucket: np.ndarray
    subword_share: np.ndarray
    other_row: np.ndarray
    other_bucket: np.ndarray


def _hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
    return np.maximum(hashes >> (64 - BUCKET_BITS), _STUTTER + 1).astype(np.int32)


def _extract_features(texts: pa.Array) -> _Features:
    vocabulary, word_ids, row_ids = split_words(texts)
    word_hashes = hash_words(vocabulary)
    vocab_ids = np.arange(len(vocabulary), dtype=np.int32)

    padded_words = "".join(
        f" {word} " for word in vocabulary.to_numpy(zero_copy_only=False)
    )
    code_points = np.frombuffer(padded_words.encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )
    char_vocab_ids = np.repeat(vocab_ids, pc.utf8_length(vocabulary).to_numpy() + 2)
    subword_vocab_ids = [vocab_ids]
    buckets = [_hash_to_bucket(word_hashes)]
    hashes = code_points
    for length in range(2, NGRAM_LENGTHS.stop):
        hashes = extend_hashes(hashes[:-1], code_points[length - 1 :])
        if length in NGRAM_LENGTHS:
            valid_mask = char_vocab_ids[: len(hashes)] == char_vocab_ids[length - 1 :]
            subword_vocab_ids.append(char_vocab_ids[length - 1 :][valid_mask])
            buckets.append(_hash_to_bucket(hashes[valid_mask]))
    subword_vocab_ids = np.concatenate(subword_vocab_ids)
    buckets = np.concatenate(buckets)

    bigram_buckets = _hash_to_bucket(
        extend_hashes(word_hashes[word_ids[:-1]], word_hashes[word_ids[1:]])
    )
    bigram_buckets[word_ids[:-1] == word_ids[1:]] = _STUTTER
    valid_mask = row_ids[:-1] == row_ids[1:]
    other_row = np.concatenate([row_ids[1:][valid_mask], np.arange(len(texts))])
    other_bucket = np.concatenate(
        [bigram_buckets[valid_mask], np.full(len(texts), _END)]
    )
    subword_weights = (1 / np.bincount(subword_vocab_ids))[subword_vocab_ids]
    return _Features(
        row_ids,
        word_ids,
        subword_vocab_ids,
        buckets,
        subword_weights,
        other_row,
        other_bucket,
    )


def to_feature_bag(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct hash buckets and their weights in its mean embedding."""
    features = _extract_features(pa.array([text], pa.large_string()))
    word_counts = np.bincount(
        features.word_entry, minlength=features.subword_entry.max(initial=0) + 1
    )
    weighted_counts = [
        word_counts[features.subword_entry] * features.subword_share,
        np.ones(len(features.other_row)),
    ]
    buckets = np.concatenate([features.subword_bucket, features.other_bucket])
    unique_buckets, inverse_indices = np.unique(buckets, return_inverse=True)
    bucket_weights = np.bincount(inverse_indices, np.concatenate(weighted_counts))
    return unique_buckets.astype(np.int32), (
        bucket_weights / bucket_weights.sum()
    ).astype(np.float32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def train(
    texts: list[str], labels: list[int], epochs: int = EPOCHS, seed: int = 0
) -> QualityModel:
    """Train with SGD on cross-entropy loss, decaying the learning rate linearly to 0."""
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((2**BUCKET_BITS, DIMENSIONS), np.float32)
    weights = rng.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32)
    biases = np.zeros(2, np.float32)
    feature_bags = [to_feature_bag(text) for text in texts]
    epochs = max(epochs, MIN_STEPS // max(len(texts), 1))
    training_order = [
        index for _ in range(epochs) for index in rng.permutation(len(texts))
    ]
    for step, index in enumerate(training_order):
        buckets, bucket_weights = feature_bags[index]
        vectors = embeddings.take(buckets, axis=0)
        doc_vector = bucket_weights @ vectors
        error = _softmax(doc_vector @ weights + biases)
        error[labels[index]] -= 1
        error *= LEARNING_RATE * (1 - step / len(training_order))
        embeddings[buckets] = vectors - np.outer(
            bucket_weights, _EMBEDDING_LR_SCALE * (weights @ error)
        )
        weights -= np.outer(doc_vector, error)
        biases -= error
    return QualityModel(embeddings, weights, biases)


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
    epochs: int = EPOCHS,
) -> QualityModel:
    """Fit a model on ``labels``, which has ``doc_id`` and ``label`` (1 for high quality, 0 for low).

    Whole documents are sampled by hash, up to ``max_rows`` documents and ``sample_bytes`` of text.
    With no training examples, every text scores 0.5.
    """
    with materialized(sample_labelled_documents(documents, labels, max_rows)) as sample:
        sizes = sample.select(
            F.xxhash64("doc_id"), "doc_id", F.octet_length("text")
        ).collect()
        id_records = []
        for _, doc_id, size in sorted(sizes):
            if size <= sample_bytes:
                id_records.append({"doc_id": doc_id})
                sample_bytes -= size
        selected_ids = from_records(sample.sparkSession, id_records, "doc_id BIGINT")
        examples = (
            sample.join(F.broadcast(selected_ids), "doc_id").toArrow().sort_by("doc_id")
        )
    return train(examples["text"].to_pylist(), examples["label"].to_pylist(), epochs)


def predict(
    texts: pa.Array, bucket_logits: np.ndarray, biases: np.ndarray
) -> np.ndarray:
    """Return the probability of class 1 for each text, using precomputed per-bucket logits.

    ``bucket_logits`` holds each embedding's product with the output weights. Averaging these is
    equivalent to projecting the mean embedding, and is cheaper.
    """
    features = _extract_features(texts)
    num_texts = len(texts)
    feature_counts = np.bincount(features.word_row, minlength=num_texts) + np.bincount(
        features.other_row
    )
    mean_logits = []
    for logits in bucket_logits:
        word_logits = np.bincount(
            features.subword_entry,
            logits[features.subword_bucket] * features.subword_share,
        )
        word_sums = np.bincount(
            features.word_row, word_logits[features.word_entry], num_texts
        )
        mean_logits.append(
            (word_sums + np.bincount(features.other_row, logits[features.other_bucket]))
            / feature_counts
        )
    return _softmax(np.stack(mean_logits, axis=1) + biases)[:, 1]


def score_quality(
    documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a ``score`` from 0 to 1, and ``predicted``: 1 if ``score >= threshold``, otherwise 0.

    The score depends only on the full text, so ids may be null and duplicate rows get the same
    score. Null and empty texts are scored on the end-of-text token alone. Empty input returns no
    rows. A 2 MB lookup table is broadcast, and there is no shuffle. Existing ``score`` and
    ``predicted`` columns are replaced, and all other columns pass through.
    """
    bucket_logits = np.ascontiguousarray((model.embeddings @ model.weights).T)
    broadcast_model = documents.sparkSession.sparkContext.broadcast(
        (bucket_logits, model.biases)
    )

    @F.arrow_udf("double")
    def predict_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(
                np.concatenate(
                    [
                        predict(chunk, *broadcast_model.value)
                        for chunk in iter_slices(texts)
                    ]
                )
            )

    scored = documents.withColumn("score", predict_udf("text"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
