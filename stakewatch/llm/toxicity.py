"""Score documents for toxicity after reversing obfuscation intended to evade filters.

Texts are first normalised by :mod:`stakewatch.llm.deobfuscation`. *Terms* are the words and word
prefixes that are significantly more common in toxic examples. A noisy-OR model gives each term
occurrence an independent probability of making the document toxic. A text's score is the maximum
over passages of any length, so a short toxic passage is not diluted by a long document.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakewatch.llm.deobfuscation import Deobfuscator, fit_character_model
from stakewatch.llm.labelling import sample_labelled_documents
from stakewatch.operators.lineage import materialized

THRESHOLD = 0.5
SAMPLE_ROWS = 20_000
MAX_TERMS = 2_000
_STEM_LENGTHS = range(3, 9)
_MAX_TERM_LENGTH = 40
# Suffix that marks a stem. Stems only match longer words, since a stem alone may be harmless.
_STEM_MARKER = "+"
# Critical value of the likelihood-ratio statistic at p = 0.001.
_CHI_SQUARED_THRESHOLD = 10.83
# Passages longer than roughly this many words need more occurrences to reach the same score.
_REFERENCE_WORD_COUNT = 1_000
# Relative tolerance for floating-point error in sums.
_ROUNDING_TOLERANCE = 1e-10
# Stopping early preserves weight on terms that look redundant in a small sample.
_EM_ITERATIONS = 50


class ToxicityModel(NamedTuple):
    """A character model, the terms and their weights, and the noisy-OR leak (baseline weight)."""

    characters: np.ndarray
    terms: list[str]
    weights: np.ndarray
    leak: float


class TermCounter:
    """Match all terms in one pass over deobfuscated text. A leading space marks a word start."""

    def __init__(self, terms: list[str]) -> None:
        self._numbers = {term: term_id for term_id, term in enumerate(terms)}
        self._automaton = ahocorasick.Automaton()
        for pattern in (term.removesuffix(_STEM_MARKER) for term in terms):
            self._automaton.add_word(pattern, pattern)
        self._automaton.make_automaton()

    def occurrences(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the word position and term id of each match, in order."""
        padded, position, cursor = f" {text}  ", 0, 0
        for end_index, pattern in self._automaton.iter(padded) if self._numbers else ():
            position = position + padded.count(" ", cursor, end_index)
            cursor = end_index
            for term in (
                (pattern,)
                if padded[end_index + 1] == " "
                else (pattern, pattern + _STEM_MARKER)
            ):
                if term in self._numbers:
                    yield position, self._numbers[term]

    def exposures(self, text: str) -> dict[int, float]:
        """Return the occurrence count of each matched term, damped by text length."""
        term_counts = Counter(term_id for _, term_id in self.occurrences(text))
        damping = _length_damping(text.count(" "))
        return {term_id: n * damping for term_id, n in term_counts.items()}

    def evidence(self, text: str, weights: np.ndarray) -> float:
        """Return the maximum weighted sum of :meth:`exposures` over all contiguous passages."""
        matches = np.fromiter(self.occurrences(text), np.dtype((np.int64, 2)))
        if not len(matches):
            return 0.0
        positions, inverse = np.unique(matches[:, 0], return_inverse=True)
        return _max_passage_score(
            positions, np.bincount(inverse, weights[matches[:, 1]])
        )


def _length_damping(n_spaces: int) -> float:
    return (1 + n_spaces / _REFERENCE_WORD_COUNT) ** -0.5


def _max_passage_score(positions: np.ndarray, weights: np.ndarray) -> float:
    """Return the maximum length-damped subarray sum of ``weights`` at increasing ``positions``.

    Treating each subarray as a (length, sum) point, the optimum is a vertex of the convex hull.
    Each vertex takes one pass, which finds the subarray farthest above a known edge.
    """
    inclusive_sums = weights.cumsum()
    exclusive_sums = inclusive_sums - weights
    vertices = [(0, weights.max()), (positions[-1] - positions[0], inclusive_sums[-1])]
    edges = [tuple(vertices)] if len(positions) > 2 else []
    while edges:
        left, right = edges.pop()
        slope = (right[1] - left[1]) / (right[0] - left[0])
        start_costs = exclusive_sums - slope * positions
        last = (
            inclusive_sums - slope * positions - np.minimum.accumulate(start_costs)
        ).argmax()
        first = start_costs[: last + 1].argmin()
        length, total = vertex = (
            positions[last] - positions[first],
            inclusive_sums[last] - exclusive_sums[first],
        )
        height = total - left[1] - slope * (length - left[0])
        if (
            left[0] < length < right[0]
            and height > _ROUNDING_TOLERANCE * inclusive_sums[-1]
        ):
            vertices.append(vertex)
            edges += [(left, vertex), (vertex, right)]
    return max(total * _length_damping(length) for length, total in vertices)


def extract_candidate_terms(text: str) -> set[str]:
    """Extract whole words and their 3- to 8-character prefixes from deobfuscated text."""
    words = set(text.split())
    stems = {
        word[:length]
        for length in _STEM_LENGTHS
        for word in words
        if len(word) > length
    }
    word_terms = {f" {word} " for word in words if len(word) <= _MAX_TERM_LENGTH}
    return word_terms | {f" {stem}{_STEM_MARKER}" for stem in stems}


def deobfuscate_text(documents: DataFrame, character_model: np.ndarray) -> Column:
    """Deobfuscate the ``text`` column using a character model. Nulls become empty strings."""
    broadcast_model = documents.sparkSession.sparkContext.broadcast(character_model)

    @F.arrow_udf("string")
    def deobfuscate_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        restore = Deobfuscator(broadcast_model.value).restore
        for texts in batches:
            yield pa.array((restore(text.as_py()) for text in texts), pa.string())

    return deobfuscate_udf("text")


def _select_discriminative_terms(
    examples: DataFrame, labels: np.ndarray, max_terms: int
) -> list[str]:
    """Select the most statistically significant terms that occur mostly in toxic examples.

    A stem is dropped if a longer one occurs in as many toxic examples: it adds no information and
    would flag harmless words missing from the sample. Each whole word is also included without its
    trailing space, so its inflections get partial weight unless the examples show they are clean.
    """

    def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 250):
                counts_by_label = [Counter(), Counter()]
                for example in batch.slice(start, 250).to_pylist():
                    counts_by_label[example["label"]].update(
                        extract_candidate_terms(example["text"])
                    )
                for label, term_counts in filter(
                    lambda pair: pair[1], enumerate(counts_by_label)
                ):
                    n = np.fromiter(term_counts.values(), np.int64)
                    yield pa.record_batch(
                        {"term": list(term_counts), "toxic": n * label, "n": n}
                    )

    toxic_rate = labels.mean()
    clean_llr_sql = (
        f"if(n > toxic, (n - toxic) * ln((1 - toxic / n) / {1 - toxic_rate}D), 0)"
    )
    ranked_terms = (
        examples.mapInArrow(count_terms, "term STRING, toxic BIGINT, n BIGINT")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n"))
        .filter(f"toxic / n > {(1 + toxic_rate) / 2}D")
        .withColumn(
            "statistic",
            F.expr(f"2 * (toxic * ln(toxic / n / {toxic_rate}D) + {clean_llr_sql})"),
        )
        .filter(F.col("statistic") >= _CHI_SQUARED_THRESHOLD)
        .orderBy(F.desc("statistic"), "term")
    )
    support = dict(ranked_terms.limit(max_terms).select("term", "toxic").collect())
    redundant_stems = {
        (term[:length] + _STEM_MARKER, n_toxic)
        for term, n_toxic in support.items()
        for length in range(len(term) - 1)
    }
    selected_terms = (
        term
        for term, n_toxic in support.items()
        if (term, n_toxic) not in redundant_stems
    )
    return list(
        dict.fromkeys(form for term in selected_terms for form in (term, term.rstrip()))
    )[:max_terms]


def _compute_exposures(examples: DataFrame, terms: list[str]) -> DataFrame:
    def compute_batch_exposures(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counter = TermCounter(terms)
        for batch in batches:
            if rows := [
                {"doc_id": example["doc_id"], "term": term_id, "exposure": exposure}
                for example in batch.to_pylist()
                for term_id, exposure in counter.exposures(example["text"]).items()
            ]:
                yield pa.RecordBatch.from_pylist(rows)

    return examples.mapInArrow(
        compute_batch_exposures, "doc_id BIGINT, term BIGINT, exposure DOUBLE"
    )


def fit_noisy_or(
    row_indices: np.ndarray,
    term_ids: np.ndarray,
    exposures: np.ndarray,
    labels: np.ndarray,
    n_terms: int,
) -> tuple[np.ndarray, float]:
    """Fit term weights and leak by expectation maximisation, each with one clean pseudo-count."""
    weights, leak = np.ones(n_terms), 0.01
    total_exposure = np.bincount(term_ids, exposures, n_terms) + 1
    for _ in range(_EM_ITERATIONS):
        evidence = leak + np.bincount(
            row_indices, weights[term_ids] * exposures, len(labels)
        )
        posterior_scale = labels / -np.expm1(-evidence)
        weights *= (
            np.bincount(term_ids, posterior_scale[row_indices] * exposures, n_terms)
            / total_exposure
        )
        leak = (leak * posterior_scale.sum() + 0.01) / (len(labels) + 1)
    return weights, float(leak)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Fit a toxicity model from ``labels`` (``doc_id, label``), where 1 is toxic and 0 is clean.

    The character model is fitted on all documents. Terms and weights are fitted on at most
    ``sample_rows`` labelled documents, with near-duplicates removed because they would inflate the
    significance of all their words. Only per-example counts for at most ``max_terms`` terms are
    collected to the driver. With no toxic examples, every text scores close to 0.
    """
    character_model = fit_character_model(documents)
    sample = sample_labelled_documents(documents, labels, sample_rows)
    minhash_sql = (
        "array_min(transform(words, (word, i) -> xxhash64(slice(words, i + 1, 5))))"
    )
    deduplicated = (
        sample.withColumn("text", deobfuscate_text(sample, character_model))
        .withColumn("words", F.split("text", " "))
        .groupBy("label", F.expr(minhash_sql))
        .agg(F.min(F.struct("doc_id", "text")).alias("first"))
        .select("label", "first.*")
    )
    with materialized(deduplicated) as examples:
        label_table = examples.select("doc_id", "label").toArrow().sort_by("doc_id")
        targets = label_table["label"].to_numpy()
        terms = (
            _select_discriminative_terms(examples, targets, max_terms)
            if 0 < targets.sum() < len(targets)
            else []
        )
        exposure_table = _compute_exposures(examples, terms).toArrow().sort_by("doc_id")
    doc_ids, term_ids, exposures = (
        column.to_numpy() for column in exposure_table.columns
    )
    row_indices = np.searchsorted(label_table["doc_id"].to_numpy(), doc_ids)
    weights, leak = fit_noisy_or(row_indices, term_ids, exposures, targets, len(terms))
    return ToxicityModel(character_model, terms, weights, leak)


def predict_toxicity(documents: DataFrame, model: ToxicityModel) -> Column:
    """Return the probability that each document's ``text`` is toxic. No shuffle is required."""
    broadcast_model = documents.sparkSession.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("double")
    def predict_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        character_model, terms, weights, leak = broadcast_model.value
        restore = Deobfuscator(character_model).restore
        counter = TermCounter(terms)
        for texts in batches:
            evidence = [
                leak + counter.evidence(restore(text.as_py()), weights)
                for text in texts
            ]
            yield pa.array(-np.expm1(-np.array(evidence, float)))

    return predict_udf("text")


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if ``score >= threshold``, otherwise 0).

    The score depends only on the full text, so ids may be null and duplicate rows get the same
    score. Null and empty texts score the same as a text with no terms. Empty input returns no rows.
    Existing ``score`` and ``predicted`` columns are overwritten, and all others pass through.
    """
    scored = documents.withColumn("score", predict_toxicity(documents, model))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that :func:`score_toxicity` classifies as clean, unchanged."""
    return documents.filter(predict_toxicity(documents, model) < threshold)
