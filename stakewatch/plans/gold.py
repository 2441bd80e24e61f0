"""Gold layer: daily activity per customer.

All event types are rolled up in a single conditional aggregation, so the events are scanned once
and partially aggregated on the map side before the shuffle.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from stakewatch.functions.columns import named_columns, filtered_aggregates
from stakewatch.functions.events import (
    IS_ACTIVITY,
    IS_BET,
    IS_DEPOSIT,
    IS_FLAG,
    IS_WITHDRAWAL,
)
from stakewatch.functions.money import money_ratio
from stakewatch.operators.repeat import repeat_in_place

DAY_KEY = ("customer_id", "date")

_BET_TOTALS = filtered_aggregates(
    IS_BET,
    num_bets="count(date_transaction_id)",
    num_wagers="count(wager_amount)",
    total_wagered="sum(wager_amount)",
    min_wager="min(wager_amount)",
    max_wager="max(wager_amount)",
    winnings_losses="sum(win_loss_amount)",
)
_DEPOSIT_TOTALS = filtered_aggregates(
    IS_DEPOSIT, num_deposits="count(*)", total_deposit_amt="sum(deposit_amount)"
)
_WITHDRAWAL_TOTALS = filtered_aggregates(
    IS_WITHDRAWAL,
    num_withdrawals="count(*)",
    total_withdrawal_amt="sum(withdrawal_amount)",
)
DAY_TOTALS = {
    **_BET_TOTALS,
    **_DEPOSIT_TOTALS,
    **_WITHDRAWAL_TOTALS,
    "flags": f"count_if({IS_FLAG})",
}

_BET_MEASURES = {
    "num_bets": "num_bets",
    "total_wagered": "coalesce(total_wagered, 0)",
    "min_wager": "coalesce(min_wager, 0)",
    "max_wager": "coalesce(max_wager, 0)",
    "mean_wager": f"coalesce({money_ratio('total_wagered', 'num_wagers')}, 0)",
    "winnings_losses": "coalesce(winnings_losses, 0)",
}
_DEPOSIT_MEASURES = {name: f"coalesce({name}, 0)" for name in _DEPOSIT_TOTALS}
_WITHDRAWAL_MEASURES = {name: f"coalesce({name}, 0)" for name in _WITHDRAWAL_TOTALS}

# Gold output columns, derived from the DAY_TOTALS aggregates.
DAY_MEASURES = {
    **_BET_MEASURES,
    **_DEPOSIT_MEASURES,
    **_WITHDRAWAL_MEASURES,
    "is_high_risk": "CAST(flags > 0 AS INT)",
}


def daily_activity_with_copies(
    events: DataFrame, dedupe_flags: bool = False, **extra_aggs: str
) -> DataFrame:
    """Return each row of :func:`daily_activity` once, with its repeat count in ``copies``.

    ``extra_aggs`` maps column names to additional aggregate expressions over the same events.
    """
    null_key_event_type = "if(customer_id IS NULL OR date IS NULL, event_type, NULL)"
    repeat_count = "1L" if dedupe_flags else "greatest(flags, 1)"
    return (
        events.filter(IS_ACTIVITY)
        .groupBy(*DAY_KEY, *named_columns(unmerged_type=null_key_event_type))
        .agg(*named_columns(**DAY_TOTALS, **extra_aggs))
        .select(
            *DAY_KEY, *named_columns(**DAY_MEASURES, copies=repeat_count), *extra_aggs
        )
    )


def daily_activity(events: DataFrame, dedupe_flags: bool = False) -> DataFrame:
    """Aggregate bets, deposits, withdrawals and flags by customer and raw date string.

    Amounts stay exact decimals. A day flagged n times appears n times unless ``dedupe_flags`` is
    set. Events with a null customer or date cannot be matched to each other, so they produce a
    separate row per event type.
    """
    daily = daily_activity_with_copies(events, dedupe_flags)
    return (
        daily.drop("copies")
        if dedupe_flags
        else repeat_in_place(daily, "copies", DAY_KEY)
    )


def _aggregate_daily(
    df: DataFrame, aggregates: Mapping[str, str], measures: Mapping[str, str]
) -> DataFrame:
    return (
        df.groupBy(*DAY_KEY)
        .agg(*named_columns(**aggregates))
        .select(*DAY_KEY, *named_columns(**measures))
    )


def daily_bets(events: DataFrame) -> DataFrame:
    """Return only the gold betting columns, with one row per customer-day that has a bet."""
    return _aggregate_daily(events.filter(IS_BET), _BET_TOTALS, _BET_MEASURES)


def daily_deposits(events: DataFrame) -> DataFrame:
    """Return the deposit count and total for each customer-day that has a deposit."""
    return _aggregate_daily(
        events.filter(IS_DEPOSIT), _DEPOSIT_TOTALS, _DEPOSIT_MEASURES
    )


def daily_withdrawals(events: DataFrame) -> DataFrame:
    """Return the withdrawal count and total for each customer-day that has a withdrawal."""
    return _aggregate_daily(
        events.filter(IS_WITHDRAWAL), _WITHDRAWAL_TOTALS, _WITHDRAWAL_MEASURES
    )


def daily_flags(events: DataFrame) -> DataFrame:
    """Return each flagged customer-day with its flag count, which is its repeat count in gold."""
    aggregates = {"flags": DAY_TOTALS["flags"]}
    return _aggregate_daily(
        events.filter(IS_FLAG), aggregates, {"is_high_risk": "1", "flags": "flags"}
    )
