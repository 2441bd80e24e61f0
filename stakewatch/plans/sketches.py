"""Dashboard metrics from mergeable sketches, using one scan and a fixed-size shuffle per group."""

from pyspark.sql import DataFrame

from stakewatch.functions.columns import named_columns
from stakewatch.functions.events import IS_BET, IS_MONEY_EVENT
from stakewatch.plans.facts import HAS_CUSTOMER_AND_DAY
from stakewatch.schemas import MONEY

# 2^14 HyperLogLog registers: a standard error of 0.8%.
DISTINCT_PRECISION = 14
# KLL sketch size: a rank error of about 0.02%.
QUANTILE_PRECISION = 16384
# Frequent-items sketch counters: a maximum count error of about 0.02% of all rows.
TRACKED_CUSTOMERS = 10_000


def approx_active_customers(
    facts: DataFrame, window_days: tuple[int, ...] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct bettors over the trailing ``window_days``, for each day with a bet."""
    # Hash the IDs because the sketch would otherwise ignore empty strings.
    sketch = f"hll_sketch_agg(xxhash64(customer_id), {DISTINCT_PRECISION})"
    estimates = {
        f"active_{days}d": f"hll_sketch_estimate(hll_union_agg(if(age < {days}, bettors, NULL)))"
        for days in window_days
    }
    return (
        facts.filter(f"played AND {HAS_CUSTOMER_AND_DAY}")
        .groupBy(*named_columns(bet_day="day"))
        .agg(*named_columns(bettors=sketch))
        .selectExpr("*", f"explode(sequence(0, {max(window_days) - 1})) AS age")
        .groupBy(*named_columns(day="date_add(bet_day, age)"))
        .agg(*named_columns(**estimates, has_bets="min(age) = 0"))
        .filter("has_bets")
        .drop("has_bets")
    )


def approx_wager_quantiles(
    events: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Return each game's exact wager count and range, along with approximate percentiles.

    The sketch stores integer cents, so each estimate is an observed wager amount, with no loss of
    precision for large values.
    """
    sketch = f"kll_sketch_agg_bigint(bigint(wager_amount * 100), {QUANTILE_PRECISION})"
    estimates = {
        f"p{p}": f"CAST(kll_sketch_get_quantile_bigint({sketch}, {p / 100}D) * 0.01 AS {MONEY})"
        for p in percentiles
    }
    metrics = named_columns(
        bets="count(*)",
        min_wager="min(wager_amount)",
        **estimates,
        max_wager="max(wager_amount)",
    )
    return (
        events.filter(f"{IS_BET} AND wager_amount IS NOT NULL")
        .groupBy("game_type")
        .agg(*metrics)
    )


def approx_heavy_customers(events: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Find heavy hitters: accounts with an estimated ``min_share`` or more of an event type.

    These may be shared terminals or bots.
    """
    max_heavy_hitters = int(1 / min_share) + 1
    max_tracked = max(TRACKED_CUSTOMERS, 10 * max_heavy_hitters)
    return (
        events.filter(f"{IS_MONEY_EVENT} AND customer_id IS NOT NULL")
        .groupBy("event_type")
        .agg(
            *named_columns(
                n="count(*)",
                top=f"approx_top_k(customer_id, {2 * max_heavy_hitters}, {max_tracked})",
            )
        )
        .selectExpr("event_type", "n", "inline(top) AS (customer_id, estimated_events)")
        .filter(f"estimated_events >= {min_share} * n")
        .drop("n")
    )
