"""Tests for Stupid Backoff scoring against Python and SQL reference implementations."""

import math
from collections import Counter

import numpy as np
import pytest

from stakewatch.llm import queries, varints
from stakewatch.llm.backoff import compute_backoff_scores
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_matches_reference_sql,
    make_df,
    generate_text,
    with_conflicting_columns,
)

ROWS = [
    *((n, f"Ba de, {generate_text(n, n)} (ba) de fi.") for n in range(60)),
    (60, "unheard-of " * 5),
    (61, "?"),
    *EDGE_CASE_ROWS,
]


def words_of(text):
    return tuple(word.lower().strip(".,;:!?\"'()") for word in (text or "").split())


def count_ngrams(texts, order):
    return Counter(
        words[start:end]
        for words in map(words_of, texts)
        for end in range(1, len(words) + 1)
        for start in range(max(end - order, 0), end + 1)
    )


def reference_score(doc_id, text, get_count, order):
    words, backoffs, score = words_of(text), 0, 0.0
    for end in range(1, len(words) + 1):
        ngram = words[max(end - order, 0) : end]
        while ngram and not get_count(ngram):
            ngram, backoffs = ngram[1:], backoffs + 1
        score += math.log10(
            get_count(ngram) / get_count(ngram[:-1])
            if ngram
            else 1 / max(get_count(()), 1)
        )
    score += backoffs * math.log10(0.4)
    return (
        doc_id,
        len(words),
        backoffs,
        score,
        10 ** (-score / len(words)) if words else None,
    )


def test_varint_pack_unpack_round_trip():
    values = np.array(
        [0, 1, 127, 128, 2**14, 2**35 - 1, 2**56, 2**64 - 1, 5], np.uint64
    )
    unpacked, offsets = varints.unpack(varints.pack(values, np.array([0, 3, 3, 8])))
    assert unpacked.tolist() == values.tolist() and offsets.tolist() == [0, 3, 3, 8]


@pytest.mark.parametrize(
    ("order", "block_bytes"), [(1, 10**9), (3, 4_000), (5, 100_000)]
)
def test_scores_documents_with_leave_one_out_counts(spark, order, block_bytes):
    corpus_counts = count_ngrams((text for _, text in ROWS), order)

    def score_leave_one_out(doc_id, text):
        doc_counts = count_ngrams([text], order)
        return reference_score(
            doc_id, text, lambda ngram: corpus_counts[ngram] - doc_counts[ngram], order
        )

    scores_df = compute_backoff_scores(
        with_conflicting_columns(make_df(spark, ROWS)),
        order=order,
        block_bytes=block_bytes,
    )
    assert_same_rows(scores_df.collect(), (score_leave_one_out(*row) for row in ROWS))


@pytest.mark.parametrize(
    "corpus", [ROWS[20:40] + EDGE_CASE_ROWS, []], ids=["some", "empty"]
)
def test_scores_documents_against_separate_corpus(spark, corpus):
    counts = count_ngrams((text for _, text in corpus), 3)
    scores_df = compute_backoff_scores(
        make_df(spark, ROWS), make_df(spark, corpus), block_bytes=100_000
    )
    assert_same_rows(
        scores_df.collect(),
        (reference_score(*row, counts.__getitem__, 3) for row in ROWS),
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, " ")]], ids=["no rows", "no words"]
)
def test_perplexity_is_null_for_corpus_without_words(spark, rows):
    expected = [(doc_id, 0, 0, 0.0, None) for doc_id, _ in rows]
    assert_same_rows(compute_backoff_scores(make_df(spark, rows)).collect(), expected)


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    result_df = queries.backoff_perplexity(spark, sample_dir)
    assert_matches_reference_sql(result_df, "backoff_perplexity", sample_dir)
