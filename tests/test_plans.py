"""Test that physical plans remain scalable and hot keys are distributed across partitions."""

import re

import pytest
from pyspark.sql import functions as F
from stakewatch.operators.repeat import COPIES_PER_CHUNK
from stakewatch.plans import features, gold, queries, transactions
from stakewatch.sources.datasets import read_events
from tests.comparing import assert_matches_sql, get_query_plan
from tests.inventing import make_events_df

# The JVM interprets methods longer than this instead of JIT-compiling them.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def events(spark, sample_dir):
    return read_events(spark, sample_dir)


def test_gold_uses_one_scan_and_one_full_shuffle(events, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    for dedupe_flags in (True, False):
        plan = get_query_plan(gold.daily_activity(events, dedupe_flags))
        assert (
            plan.count("FileScan"),
            len(re.findall("- Exchange .*ENSURE", plan)),
        ) == (1, 1)
        assert "Join" not in plan and "Sort" not in plan


def test_gold_rebalances_only_days_with_high_flag_counts(events):
    plan = get_query_plan(gold.daily_activity(events))
    (rebalance_subplan,) = re.findall(r"(?s)REBALANCE.*?HashAggregate", plan)
    assert re.search(rf"Filter .*> {COPIES_PER_CHUNK}", rebalance_subplan)


def test_layer_reconciliation_uses_one_scan(spark, sample_dir):
    plan = get_query_plan(queries.layer_reconciliation(spark, sample_dir))
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Join")) == (
        1,
        2,
        0,
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    "query",
    [
        queries.customer_features,
        queries.point_in_time_features,
        queries.balance_breaks,
        queries.losing_streaks,
        queries.redeposit_after_withdrawal,
        queries.game_transitions,
        queries.event_quality_report,
        queries.cohort_retention,
    ],
)
def test_event_level_plans_avoid_unscalable_operators(spark, sample_dir, query):
    plan = get_query_plan(query(spark, sample_dir))
    assert not re.search("Broadcast|Cartesian|Python|SinglePartition", plan)


def test_feature_codegen_stays_below_jit_method_size_limit(
    spark, sample_dir, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    code = get_query_plan(queries.customer_features(spark, sample_dir), "codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code)))
        < MAX_COMPILED_METHOD_BYTES
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_day_with_high_flag_count_is_distributed_across_partitions(spark):
    # Synthetic data: the source sends the same flag 50,000 times.
    flags_df = spark.range(50_000).selectExpr(
        "'shop' AS customer_id",
        "'2022-01-01' AS date",
        "'flagged_high_risk' AS event_type",
    )
    daily_df = gold.daily_activity(
        make_events_df(spark).unionByName(flags_df, allowMissingColumns=True)
    )
    partition_sizes = [
        row["count"]
        for row in daily_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 50_000 and max(partition_sizes) < 50_000 / 3


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize("customer", ["'shop'", "string(NULL)"])
def test_skewed_feature_requests_are_distributed_across_partitions(
    spark, events, customer
):
    # Synthetic data: 20,000 feature requests for the same customer on the same day.
    requests_df = spark.range(20_000).selectExpr(
        "id AS request_id",
        f"{customer} AS customer_id",
        "timestamp_ntz'2022-06-01' requested_at",
    )
    features_df = features.point_in_time_features(requests_df, events)
    partition_ids = (
        features_df.select(F.spark_partition_id().alias("task"), "win_rate")
        .toPandas()
        .task
    )
    assert (
        len(partition_ids) == 20_000 and partition_ids.value_counts().max() < 20_000 / 3
    )


@pytest.mark.usefixtures("as_on_a_cluster")
def test_day_with_duplicate_transaction_ids_is_split_into_ordered_blocks(spark):
    # Synthetic data: a terminal assigns the same transaction ID to every bet.
    bets_df = spark.range(120_000).selectExpr(
        "'shop' AS customer_id",
        "'2022-01-01' AS date",
        "1 AS date_transaction_id",
        "id AS wager",
    )
    blocks = transactions.distinct_transactions(bets_df, "wager").groupBy("block")
    block_stats = sorted(
        blocks.agg(F.min("wager"), F.max("wager"), F.count("*")).collect()
    )
    assert all(
        max_wager - min_wager + 1 == size < 30_000
        for _, min_wager, max_wager, size in block_stats
    )
    assert block_stats == sorted(block_stats, key=lambda row: row[1])


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    "name", ["balance_breaks", "losing_streaks", "redeposit_after_withdrawal"]
)
def test_splitting_oversized_blocks_preserves_results(
    spark, hostile_dir, monkeypatch, name
):
    monkeypatch.setattr(transactions, "CROWDED_ROWS", 3)
    assert_matches_sql(getattr(queries, name)(spark, hostile_dir), name, hostile_dir)
