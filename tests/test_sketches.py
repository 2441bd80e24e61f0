"""Test sketch error bounds on inputs large enough to trigger compaction."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal

import pytest

from stakewatch.plans import sketches
from stakewatch.plans.facts import HAS_CUSTOMER_AND_DAY, event_facts
from stakewatch.sources.datasets import read_events
from tests.inventing import LARGEST_AMOUNT, make_bet, make_events_df


@pytest.fixture(scope="module")
def events(spark, hostile_dir):
    # Synthetic bets: one customer has a third, a few are heavy hitters, most appear once or twice.
    customer_id_expr = (
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN 240000 div id ELSE id div 5 END"
    )
    skewed_bets_df = spark.range(240_000, numPartitions=6).selectExpr(
        f"string({customer_id_expr}) AS customer_id",
        "string(date_add('2022-01-01', int(pmod(hash(id), 45)))) AS date",
        "'bet' AS event_type",
        "if(id % 4 = 0, NULL, 'slots') AS game_type",
        "CAST(pmod(hash(id, 1), 9999999) / 100 AS DECIMAL(18,2)) AS wager_amount",
    )
    return read_events(spark, hostile_dir).unionByName(
        skewed_bets_df, allowMissingColumns=True
    )


def test_active_customer_estimates_are_within_five_percent(events):
    facts_df = event_facts(events)
    bettors_by_day = defaultdict(set)
    for day, customer_id in facts_df.filter(f"played AND {HAS_CUSTOMER_AND_DAY}")[
        "day", "customer_id"
    ].collect():
        bettors_by_day[day].add(customer_id)
    estimates = sketches.approx_active_customers(facts_df).collect()
    assert sorted(row.day for row in estimates) == sorted(bettors_by_day)
    for row in estimates:
        for window_days in (1, 7, 30):
            exact_count = len(
                set().union(
                    *(
                        bettors_by_day[row.day - timedelta(lag)]
                        for lag in range(window_days)
                    )
                )
            )
            assert (
                abs(row[f"active_{window_days}d"] - exact_count) <= 0.05 * exact_count
            )


def test_wager_quantiles_are_within_rank_error_bound(events):
    wagers_by_game = defaultdict(list)
    bets_df = events.filter("event_type = 'bet' AND wager_amount IS NOT NULL")
    for game_type, wager in (
        bets_df.select("game_type", "wager_amount").sort("wager_amount").collect()
    ):
        wagers_by_game[game_type].append(wager)
    estimates = sketches.approx_wager_quantiles(events).collect()
    assert len(estimates) == len(wagers_by_game)
    for row in estimates:
        wagers = wagers_by_game[row.game_type]
        assert (row.bets, row.min_wager, row.max_wager) == (
            len(wagers),
            wagers[0],
            wagers[-1],
        )
        for q, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert estimate in wagers
            assert bisect_left(wagers, estimate) <= (q + 0.001) * row.bets + 1
            assert bisect_right(wagers, estimate) >= (q - 0.001) * row.bets - 1


def test_quantile_preserves_decimal_precision_for_large_wager(spark):
    large_wager_df = make_events_df(spark, make_bet(wager=LARGEST_AMOUNT))
    (row,) = sketches.approx_wager_quantiles(large_wager_df).collect()
    assert row.p50 == Decimal(LARGEST_AMOUNT)


def test_heavy_hitters_include_frequent_and_exclude_infrequent_customers(events):
    customer_events_df = events.dropna(subset="customer_id")
    transactions_df = customer_events_df.filter(
        "event_type IN ('bet', 'deposit', 'withdrawal')"
    )
    totals = dict(transactions_df.groupBy("event_type").count().collect())
    estimates = {
        row[:2]: row[2] for row in sketches.approx_heavy_customers(events).collect()
    }
    for event_type, customer_id, exact_count in (
        transactions_df.groupBy("event_type", "customer_id").count().collect()
    ):
        estimate = estimates.pop((event_type, customer_id), None)
        if estimate is None:
            assert exact_count < 0.002 * totals[event_type]
        else:
            assert (
                exact_count >= 0.001 * totals[event_type] >= abs(estimate - exact_count)
            )
    assert not estimates


def test_empty_input_returns_no_estimates(spark):
    empty_df = make_events_df(spark)
    assert sketches.approx_active_customers(event_facts(empty_df)).isEmpty()
    assert sketches.approx_wager_quantiles(empty_df).isEmpty()
    assert sketches.approx_heavy_customers(empty_df).isEmpty()
