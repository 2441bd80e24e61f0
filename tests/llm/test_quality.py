"""Tests for the subword quality classifier: scoring formula and held-out performance."""

import numpy as np
import pyarrow as pa
import pytest

from stakewatch.llm import quality, queries, tables
from stakewatch.llm.words import iter_slices
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_df,
    generate_text,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id LONG, label INT"


def corrupt_text(text: str) -> str:
    """Corrupt the text to create a synthetic low-quality example."""
    return text.upper().replace(" ", "!! ")


EXAMPLES = [
    generate_text(40, n) if n % 3 else corrupt_text(generate_text(40, n))
    for n in range(150)
]
EXAMPLE_LABELS = [int(n % 3 > 0) for n in range(150)]


@pytest.fixture(scope="module")
def model():
    return quality.train(EXAMPLES, EXAMPLE_LABELS)


def test_score_matches_softmax_of_mean_embedding_logits(spark, model):
    rows = [*EDGE_CASE_ROWS, (1, "ba ba ba de"), (2, corrupt_text(generate_text(9, 0)))]
    scored = quality.score_quality(
        with_conflicting_columns(make_df(spark, rows)), model
    )
    assert_conflicting_columns_preserved(scored, "Score")
    scored_rows = scored.collect()
    assert len(scored_rows) == len(rows)
    for row in scored_rows:
        buckets, frequencies = quality.to_feature_bag(row.text or "")
        exp_negative, exp_positive = np.exp(
            frequencies @ model.embeddings[buckets] @ model.weights + model.biases
        )
        assert row.score == pytest.approx(
            exp_positive / (exp_negative + exp_positive), abs=1e-4
        )
        assert row.predicted == (row.score >= 0.3)


def test_character_ngrams_generalise_to_unseen_words(model):
    unseen = " ".join(
        f"{word}ba" for word in generate_text(120, 999).split() if len(word) == 6
    )
    assert not set(unseen.split()) & set(" ".join(EXAMPLES).split())
    logits = (model.embeddings @ model.weights).T
    clean_score, corrupted_score = quality.predict(
        pa.array([unseen, corrupt_text(unseen)]), logits, model.biases
    )
    assert corrupted_score < 0.3 < clean_score


def test_iter_slices_does_not_split_or_drop_texts():
    texts = pa.array(["abc", None, "", "x" * 50, "de", "fgh"])
    batches = [batch.to_pylist() for batch in iter_slices(texts, 10)]
    assert len(batches) > 1 and sum(batches, []) == texts.to_pylist()


def test_training_samples_whole_texts_within_byte_limit(spark, monkeypatch):
    monkeypatch.setattr(quality, "train", lambda texts, *_: texts)
    documents = with_conflicting_columns(
        make_df(spark, [*enumerate(EXAMPLES), *EDGE_CASE_ROWS])
    )
    labels = make_df(
        spark,
        [*enumerate(EXAMPLE_LABELS), (904, 1), (905, None), (None, 1)],
        LABEL_SCHEMA,
    )
    texts = quality.fit_quality(documents, labels, sample_bytes=5000)
    assert set(texts) <= set(EXAMPLES) and 4500 < sum(map(len, texts)) <= 5000


def test_empty_training_set_gives_neutral_score(spark):
    empty_df = make_df(spark, [])
    model = quality.fit_quality(empty_df, make_df(spark, [], LABEL_SCHEMA))
    assert quality.score_quality(empty_df, model).collect() == []
    assert (
        quality.score_quality(make_df(spark, [(1, None)]), model).first().score == 0.5
    )


def test_held_out_recall_meets_threshold_for_each_class(spark, larger_dir):
    scored = queries.quality_scores(spark, larger_dir)
    test_set = (
        scored.where("held_out")
        .join(tables.read_labels(spark, larger_dir), "doc_id")
        .toPandas()
    )
    assert (test_set.predicted == test_set.quality).groupby(
        test_set.quality
    ).mean().min() >= 0.97
