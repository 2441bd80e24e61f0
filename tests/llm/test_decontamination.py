"""Tests for benchmark decontamination, using handwritten cases and reference SQL."""

import pytest

from stakewatch.llm import decontamination, queries
from tests.comparing import assert_same_rows, get_query_plan
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    assert_matches_reference_sql,
    make_df,
    generate_text,
    with_conflicting_columns,
)


def make_passage(start: int, stop: int) -> str:
    return " ".join(f"q{n}" for n in range(start, stop))


# Maps each text to its expected (n_words, n_hit, spans, item_ids, contaminated).
CASES = {
    make_passage(0, 12): (12, 0, [], [], False),
    make_passage(1, 16).upper().replace(" ", ",\n"): (15, 15, [(0, 15)], [2, 10], True),
    f"{make_passage(0, 13)} {generate_text(247, 1)}": (260, 13, [(0, 13)], [10], True),
    f"{make_passage(0, 13)} {generate_text(248, 1)}": (261, 13, [(0, 13)], [10], False),
    "-- Short É one: stays_here short É one. short é one": (
        11,
        6,
        [(0, 3), (5, 8)],
        [3],
        True,
    ),
    "no name": (2, 2, [(0, 2)], [], True),
    f"{LONG_TEXT} {make_passage(7, 20)}": (60_013, 13, [(60_000, 60_013)], [10], False),
}
ROWS = [*enumerate(CASES), *[(None, "no name")] * 2, (0, "no name"), *EDGE_CASE_ROWS]


@pytest.fixture
def benchmark(spark):
    items = [
        (10, make_passage(0, 20)),
        *[(2, make_passage(2, 15))] * 2,
        (3, "short É one"),
    ]
    items += [(4, None), (5, "?"), (None, "no name")]
    return make_df(spark, items, "item_id LONG, text STRING")


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("limit", [0, 32, 2**20])
def test_finds_same_hits_with_and_without_broadcast(
    spark, benchmark, monkeypatch, limit
):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", limit)
    documents_df = with_conflicting_columns(make_df(spark, ROWS))
    plan = get_query_plan(
        decontamination._find_benchmark_hits(documents_df, benchmark, 13)
    )
    assert ("Broadcast" in plan) == bool(limit) and "Python" not in plan

    result_df = decontamination.find_contamination(documents_df, benchmark)
    assert_conflicting_columns_preserved(result_df, "spans", "n_hit")
    rows = result_df[
        "text", "n_words", "n_hit", "spans", "item_ids", "contaminated"
    ].collect()
    assert len(rows) == len(ROWS)
    for text, *actual in rows:
        assert tuple(actual) == CASES.get(
            text, (len((text or "").split()), 0, [], [], False)
        )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_prefilter_has_no_false_negatives_and_few_false_positives(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", 8_000)
    windows_df = spark.range(100_000).selectExpr("id", "xxhash64(id) AS hash")
    hashes_df = spark.range(2_000).selectExpr("xxhash64(id) AS hash")
    candidate_ids = {
        row.id
        for row in decontamination._prefilter_windows(
            windows_df, hashes_df, 8 * 2_000
        ).collect()
    }
    assert candidate_ids >= set(range(2_000)) and len(candidate_ids) < 2_000 + 1_500


def test_drops_only_contaminated_documents(spark, benchmark):
    documents_df = with_conflicting_columns(make_df(spark, ROWS))
    clean_df = decontamination.drop_contaminated(documents_df, benchmark)
    assert clean_df.dtypes == documents_df.dtypes
    expected = [row for row in ROWS if not CASES.get(row[1], [False])[-1]]
    assert_same_rows(clean_df["doc_id", "text"].collect(), expected)


def test_removes_passages_and_preserves_remaining_text(spark, benchmark):
    clean_df = decontamination.remove_passages(
        with_conflicting_columns(make_df(spark, ROWS)), benchmark
    )
    assert_conflicting_columns_preserved(clean_df)
    remaining_texts = [
        make_passage(0, 12),
        "",
        generate_text(247, 1),
        generate_text(248, 1),
        "-- stays_here short é one",
        "",
    ]
    expected = dict(zip(CASES, [*remaining_texts, f"{LONG_TEXT} "]))
    assert_same_rows(
        clean_df["doc_id", "text"].collect(),
        ((n, expected.get(text, text)) for n, text in ROWS),
    )


def test_finds_no_contamination_with_empty_inputs(spark, benchmark):
    assert (
        decontamination.find_contamination(make_df(spark, []), benchmark).collect()
        == []
    )
    clean_df = decontamination.drop_contaminated(
        make_df(spark, ROWS), benchmark.limit(0)
    )
    assert clean_df.count() == len(ROWS)


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    result_df = queries.benchmark_contamination(spark, sample_dir)
    assert_matches_reference_sql(result_df, "benchmark_contamination", sample_dir)
