"""Test the generic operators against brute-force results on multi-partition inputs."""

import random
import statistics
from collections import Counter
from itertools import accumulate, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from stakewatch.operators.cumulative import weighted_median, with_running_totals
from stakewatch.operators.joins import (
    lookup_join,
    rows_in,
    rows_not_in,
    salted_lookup_join,
)
from stakewatch.operators.lineage import materialized
from stakewatch.operators.neighbours import (
    CELLS_PER_PROBE,
    find_cells_within_radius,
    build_kd_tree,
    nearest_neighbours,
)
from stakewatch.operators.partitions import KeyFilter
from stakewatch.operators.repeat import repeat_in_place, repeat_rows
from stakewatch.operators.sequences import with_next_value, with_previous
from stakewatch.sources import files
from stakewatch.sources.records import from_records
from tests.comparing import assert_same_rows, get_query_plan

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


@pytest.fixture(scope="module")
def series():
    """Return rows sorted by key and position, skewed towards one hot key."""
    rng = random.Random(3)
    return [
        {
            "key": key,
            "block": pos // 10,
            "at": pos,
            "value": rng.choice([None, None, None, pos]),
        }
        for key, length in (("cold", 7), ("hot", 400), ("single", 1))
        for pos in sorted(rng.sample(range(2000), length))
    ]


@pytest.fixture
def series_frame(spark, series):
    return from_records(
        spark, series, "key STRING, block INT, at INT, value INT"
    ).repartition(5)


def group_by_key(series):
    return [list(rows) for _, rows in groupby(series, key=lambda row: row["key"])]


def test_with_previous_crosses_block_boundaries(series, series_frame):
    result_df = with_previous(series_frame, ["key"], ["block"], ["at"])
    expected = [
        (row["key"], row["at"], rows[i - 1]["at"] if i else None)
        for rows in group_by_key(series)
        for i, row in enumerate(rows)
    ]
    assert_same_rows(result_df.select("key", "at", "previous.at").collect(), expected)


def test_with_next_value_skips_nulls_across_blocks(series, series_frame):
    result_df = with_next_value(series_frame, ["key"], ["block"], ["at"], "value")
    expected = [
        (
            row["key"],
            row["at"],
            next((r["value"] for r in rows[i + 1 :] if r["value"]), None),
        )
        for rows in group_by_key(series)
        for i, row in enumerate(rows)
    ]
    assert_same_rows(result_df.select("key", "at", "next_value").collect(), expected)


def test_running_totals_accumulate_across_partitions(series, series_frame):
    totals_df = with_running_totals(series_frame, ["key"], [F.desc("at")], ["block"])
    expected = [
        (row["key"], row["at"], running_total, sum(r["block"] for r in rows))
        for rows in group_by_key(series)
        for row, running_total in zip(
            rows[::-1], accumulate(r["block"] for r in rows[::-1])
        )
    ]
    assert_same_rows(
        totals_df.select("key", "at", "running_block", "total_block").collect(),
        expected,
    )


def test_weighted_median_matches_median_of_raw_values(series, series_frame):
    counts_df = series_frame.groupBy("key", "block").agg(F.count("*").alias("n"))
    cumulative_df = with_running_totals(counts_df, ["key"], ["block"], ["n"])
    medians_df = cumulative_df.groupBy("key").agg(F.expr(weighted_median("block", "n")))
    assert dict(medians_df.collect()) == {
        rows[0]["key"]: statistics.median(row["block"] for row in rows)
        for rows in group_by_key(series)
    }


@pytest.mark.parametrize("repeat", [repeat_rows, repeat_in_place])
def test_repeat_distributes_large_counts_across_partitions(spark, repeat):
    counts = {"one": 1, "a chunk": 10, "just over": 11, "many": 995}
    df = from_records(
        spark, [{"k": k, "n": n} for k, n in counts.items()], "k STRING, n BIGINT"
    )
    copies = (
        repeat(df, "n", ["k"], chunk=10).select("k", F.spark_partition_id()).collect()
    )
    assert Counter(key for key, _ in copies) == counts
    assert len({partition_id for key, partition_id in copies if key == "many"}) > 4


def test_null_keys_match_in_filters_but_not_in_lookups(spark):
    left_df = from_records(
        spark, [{"k": k} for k in ("a", "a", "b", "", None)], "k STRING"
    )
    right_df = from_records(
        spark, [{"k": "a", "v": 1}, {"k": None, "v": 2}], "k STRING, v INT"
    )
    assert_same_rows(
        rows_in(left_df, right_df, ["k"]).collect(), [("a",), ("a",), (None,)]
    )
    assert_same_rows(rows_not_in(left_df, right_df, ["k"]).collect(), [("b",), ("",)])
    assert_same_rows(
        lookup_join(left_df, right_df, ["k"]).collect(),
        [("a", 1), ("a", 1), ("b", None), ("", None), (None, None)],
    )


def test_lookup_join_supports_aqe_skew_join(spark, configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(90_000, numPartitions=8).selectExpr(
        "nullif(if(id % 3 = 0, 0, id % 5000), 7) AS k", "md5(string(id)) AS payload"
    )
    joined_df = lookup_join(skewed_df, skewed_df.groupBy("k").count(), ["k"])
    assert len(joined_df.collect()) == 90_000
    assert "skew=true" in get_query_plan(joined_df)


@pytest.mark.parametrize("hot", ["'shop'", "NULL"])
def test_salted_lookup_join_distributes_identical_hot_key_rows(spark, configure, hot):
    configure({"spark.sql.shuffle.partitions": "32"})
    skewed_df = spark.range(240_000, numPartitions=16).selectExpr(
        f"if(id % 3 = 0, {hot}, string(id)) k"
    )
    lookup_df = from_records(
        spark, [{"k": "shop", "v": 1}, {"k": "7", "v": 2}], "k STRING, v INT"
    )
    joined_df = salted_lookup_join(skewed_df, lookup_df, ["k"]).withColumn(
        "task", F.spark_partition_id()
    )
    counts = (
        joined_df.groupBy(F.expr(f"k <=> {hot} AS hot"), "v", "task").count().toPandas()
    )
    assert (
        counts["count"].sum() == 240_000 and counts["count"][counts.v == 2].sum() == 1
    )
    assert counts["count"][counts.v == 1].sum() == (0 if hot == "NULL" else 80_000)
    assert counts["count"][counts.hot].max() <= 80_000 / 3


def test_materialized_deletes_files_on_exit(spark):
    with materialized(spark.range(3).coalesce(1)) as df:
        (path,) = df.inputFiles()
        assert files.exists(spark, path) and df.count() == 3
    assert not files.exists(spark, path)


@pytest.mark.parametrize(
    ("limit", "shuffles"), [(0, True), (100, True), (10_000, False)]
)
def test_key_filter_broadcasts_only_within_limit(spark, limit, shuffles):
    df = spark.range(400).selectExpr(
        "string(nullif(id, 0)) AS k", "int(id div 100) AS part"
    )
    predicate = "k IS NULL OR k = '150' OR (part = 2 AND int(k) % 2 = 0)"
    key_filter = KeyFilter(df.where(predicate), ["k"], "part", limit)
    assert key_filter.partitions == {0, 1, 2}
    assert_same_rows(key_filter.inside(df).collect(), df.where(predicate).collect())
    assert_same_rows(
        key_filter.outside(df).collect(), df.where(f"NOT ({predicate})").collect()
    )
    assert ("SortMergeJoin" in get_query_plan(key_filter.inside(df))) == shuffles


def make_points_df(spark, prefix, vectors):
    records = [{"id": f"{prefix}{i}", "vector": list(v)} for i, v in enumerate(vectors)]
    return from_records(spark, records, "id STRING, vector ARRAY<DOUBLE>").repartition(
        3
    )


@pytest.mark.parametrize("candidate_count", [0, 3, 1500])
def test_nearest_neighbours_are_exact_when_all_cells_within_radius_are_searched(
    spark, candidate_count
):
    rng = np.random.default_rng(5)
    candidates = rng.exponential(size=(candidate_count, 4)).round(1)
    candidates[::3] = 0
    dense_cluster = 3 + rng.normal(scale=0.01, size=(200, 4))
    queries = np.vstack(
        [rng.exponential(size=(150, 4)), np.zeros((20, 4)), dense_cluster, [[1e6] * 4]]
    )

    input_dfs = make_points_df(spark, "q", queries), make_points_df(
        spark, "c", candidates
    )
    neighbours = nearest_neighbours(
        *input_dfs, k=5, cell_rows=40, cells_per_probe=1500
    ).collect()

    assert len(neighbours) == len(queries) * min(5, candidate_count)
    assert len({(row.id, row.neighbour) for row in neighbours}) == len(neighbours)
    for row in neighbours:
        distances = np.linalg.norm(candidates - queries[int(row.id[1:])], axis=1)
        assert row.distance == pytest.approx(
            distances[int(row.neighbour[1:])], rel=1e-12
        )
        assert row.distance == pytest.approx(
            np.sort(distances)[row.rank - 1], rel=1e-12
        )


def test_nearest_neighbours_have_high_recall_with_many_cells(spark):
    rng = np.random.default_rng(6)
    candidates = rng.normal(size=(30_000, 10))
    queries = rng.normal(size=(200, 10))
    input_dfs = make_points_df(spark, "q", queries), make_points_df(
        spark, "c", candidates
    )
    neighbours = nearest_neighbours(*input_dfs, k=5, cell_rows=256).collect()
    kth_distances = [
        np.sort(np.linalg.norm(candidates - query, axis=1))[4] for query in queries
    ]
    assert len(neighbours) == 5 * len(queries)
    assert (
        np.mean(
            [
                row.distance <= kth_distances[int(row.id[1:])] + 1e-9
                for row in neighbours
            ]
        )
        >= 0.9
    )


@pytest.mark.parametrize("cells", [128, 1024])
def test_cells_per_probe_is_independent_of_tree_size(cells):
    points = np.random.default_rng(7).normal(size=(8 * cells, 10))
    tree = build_kd_tree(points, most=8, least=1)
    probes = points[:100] + 0.01
    _, containing_cells = find_cells_within_radius(tree, probes, np.zeros(100), 1)
    probe_indices, visited_cells = find_cells_within_radius(
        tree, probes, np.full(100, 9.0), CELLS_PER_PROBE
    )
    assert set(np.bincount(probe_indices)) == {CELLS_PER_PROBE}
    assert set(enumerate(containing_cells)) <= set(zip(probe_indices, visited_cells))
