"""Streaming aggregations: daily customer activity and alerts on frequent deposits."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stakewatch.functions.columns import named_columns
from stakewatch.functions.events import IS_ACTIVITY, IS_DEPOSIT
from stakewatch.functions.money import cast_decimals_to_double, total
from stakewatch.operators.partitions import BY_DAY, BY_MONTH, with_period
from stakewatch.plans.gold import DAY_KEY, DAY_MEASURES, DAY_TOTALS
from stakewatch.sources.warehouse import Warehouse
from stakewatch.streaming.sinks import start_upsert_stream

LIVE_DAILY_ACTIVITY = "live_daily_activity"
DEPOSIT_ALERTS = "deposit_alerts"


def track_daily_activity(
    warehouse: Warehouse,
    feed_df: DataFrame,
    every: str | None = None,
    period: str = BY_MONTH,
) -> StreamingQuery:
    """Upsert the gold metrics for each customer and day with new data, however late it arrives."""
    daily_df = (
        feed_df.filter(
            f"{IS_ACTIVITY} AND customer_id IS NOT NULL AND date IS NOT NULL"
        )
        .groupBy(*DAY_KEY)
        .agg(*named_columns(**DAY_TOTALS))
        .select(*DAY_KEY, *named_columns(**DAY_MEASURES))
    )
    stream_df = with_period(cast_decimals_to_double(daily_df), period)
    return start_upsert_stream(
        warehouse, LIVE_DAILY_ACTIVITY, stream_df, DAY_KEY, every
    )


def alert_on_deposits(
    warehouse: Warehouse,
    feed_df: DataFrame,
    every: str | None = None,
    min_deposits: int = 3,
    window: str = "24 hours",
    slide: str = "6 hours",
) -> StreamingQuery:
    """Upsert an alert for each customer and sliding window with at least ``min_deposits`` deposits.

    Counts only increase, so an alert may be updated but is never retracted.
    """
    alerts_df = (
        feed_df.filter(f"{IS_DEPOSIT} AND customer_id IS NOT NULL")
        .groupBy("customer_id", F.window("received_at", window, slide))
        .agg(
            *named_columns(
                deposits="count(*)", deposited=f"double({total('deposit_amount')})"
            )
        )
        .filter(f"deposits >= {min_deposits}")
        .selectExpr(
            "customer_id", "window.start AS window_start", "deposits", "deposited"
        )
    )
    stream_df = with_period(alerts_df, BY_DAY, "window_start")
    return start_upsert_stream(
        warehouse, DEPOSIT_ALERTS, stream_df, ("customer_id", "window_start"), every
    )
