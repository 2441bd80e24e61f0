"""Tests for source mixing: target sizes, schedules and training sequence order."""

from collections import Counter

import numpy as np
import pytest

from stakewatch.llm import mixing, queries
from tests.comparing import assert_same_rows, get_query_plan
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_df,
    generate_text,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = "doc_id LONG, text STRING, source STRING"
SCHEDULE_SCHEMA = "source STRING, schedule ARRAY<DOUBLE>"


def reference_targets(sizes: dict) -> dict:
    """Allocate a 150% budget by weights 5, 2 and 1, redistributing any excess over two epochs."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)}
    capped = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        shares = {
            source: remaining_budget * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            name: 2.0 * sizes[name]
            for name in uncapped
            if shares[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def assert_meets_targets(rows) -> None:
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in rows:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    targets = reference_targets(sizes)
    for row in rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken in (0, row.size, 2 * row.size)
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source] / 2
        for source in sizes
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_edge_case_rows_and_sources_meet_targets_regardless_of_partitioning(spark):
    sources = ["hot"] * 4 + ["", "Z", "a", "é", "\uffff", "😀", None]
    rows = [(n, generate_text(5 + n % 20, n), sources[n % 11]) for n in range(330)]
    rows += [*((*row, "odd") for row in EDGE_CASE_ROWS), (999, "", "wordless")]
    documents = with_conflicting_columns(make_df(spark, rows, DOCUMENT_SCHEMA))
    schedules = mixing.assign_schedules_round_robin(documents, queries.CURRICULUM)
    placements = mixing.place_documents(documents, schedules).collect()
    expected_sizes = ((doc_id, len((text or "").split())) for doc_id, text, _ in rows)
    assert_same_rows(((row.doc_id, row.size) for row in placements), expected_sizes)
    assert_meets_targets(placements)

    sequence = mixing.build_training_sequence(documents.repartition(5), schedules)
    assert_conflicting_columns_preserved(sequence, "position")
    assert "rangepartitioning(position" in get_query_plan(
        sequence
    ) and "Python" not in get_query_plan(sequence)
    samples = sequence["doc_id", "epoch", "position"].collect()
    assert_same_rows(
        samples,
        ((r.doc_id, *sample) for r in placements for sample in enumerate(r.positions)),
    )
    assert [row.position for row in samples] == sorted(row.position for row in samples)


def test_each_source_is_sampled_according_to_its_schedule(spark):
    source_weights = {
        "rising": [0.0, 2.0],
        "falling": [2.0, 0.0],
        "pausing": [3.0, 0.0, 0.0, 3.0],
    }
    rows = [
        (n, generate_text(10, n), [*source_weights, "unplanned"][n % 4])
        for n in range(800)
    ]
    schedules = make_df(spark, source_weights.items(), SCHEDULE_SCHEMA)
    sequence = mixing.build_training_sequence(
        make_df(spark, rows, DOCUMENT_SCHEMA), schedules, 1.2
    ).toPandas()
    assert sequence.source.value_counts().to_dict() == dict.fromkeys(
        source_weights, 320
    )
    times = (np.arange(100_000) + 0.5) / 100_000
    for source, samples in sequence.groupby("source"):
        weights = np.interp(
            times,
            np.linspace(0, 1, len(source_weights[source])),
            source_weights[source],
        )
        cumulative_counts = 320 * np.interp(
            samples.position, times, weights.cumsum() / weights.sum()
        )
        assert cumulative_counts == pytest.approx(np.arange(320) + 0.5, abs=0.02)
        assert samples.epoch.is_monotonic_increasing


def test_rejects_negative_weight(spark):
    documents = make_df(spark, [(1, "ba", "a")], DOCUMENT_SCHEMA)
    with pytest.raises(Exception, match="none negative"):
        mixing.place_documents(
            documents, make_df(spark, [("a", [1.0, -1.0])], SCHEDULE_SCHEMA)
        )


def test_empty_input_returns_no_rows(spark):
    empty_df = make_df(spark, [], DOCUMENT_SCHEMA)
    assert (
        mixing.place_documents(empty_df, make_df(spark, [], SCHEDULE_SCHEMA)).collect()
        == []
    )


def test_sample_corpus_meets_targets(spark, sample_dir):
    assert_meets_targets(queries.curriculum_mix(spark, sample_dir).collect())
