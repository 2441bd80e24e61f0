"""Entry points that run the streaming jobs on a data folder, each in a scratch warehouse.

Archived input is replayed one batch at a time. After each batch, the job starts, processes all
available data and stops, as it would under a scheduler.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stakewatch.functions.money import cast_decimals_to_double
from stakewatch.jobs import medallion
from stakewatch.jobs.queries import publish_scratch_features
from stakewatch.operators.partitions import BY_MONTH
from stakewatch.sources.datasets import (
    read_events,
    read_feed,
    read_lines,
    read_requests,
)
from stakewatch.sources.replay import split_by_key, split_by_time
from stakewatch.sources.warehouse import Warehouse
from stakewatch.streaming import activity, answering, flag_watch, ingestion, sessions
from stakewatch.streaming.runner import stream_feed, stream_requests


def _replay_feed(
    warehouse: Warehouse,
    data_dir: str,
    start_job: Callable[[Warehouse, DataFrame], StreamingQuery],
) -> Warehouse:
    spark = warehouse.spark
    landing_dir = warehouse.path("landing")
    for batch_df in split_by_time(read_feed(spark, data_dir), "received_at"):
        batch_df.write.mode("append").parquet(landing_dir)
        start_job(warehouse, stream_feed(spark, landing_dir)).awaitTermination()
    return warehouse


def stream_silver_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the feed into the five silver tables and return their union."""
    warehouse = _replay_feed(Warehouse.scratch(spark), data_dir, ingestion.fan_out)
    return ingestion.routed_deliveries(warehouse)


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate feed events, excluding those already in bronze."""
    warehouse = Warehouse.scratch(spark)
    medallion.overwrite_table(
        warehouse, medallion.BRONZE_TABLE, read_events(spark, data_dir), BY_MONTH
    )
    return _replay_feed(warehouse, data_dir, ingestion.drop_resends).read(
        ingestion.NEW_EVENTS
    )


def stream_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate each customer's daily activity from the feed."""
    warehouse = _replay_feed(
        Warehouse.scratch(spark), data_dir, activity.track_daily_activity
    )
    return warehouse.read(activity.LIVE_DAILY_ACTIVITY)


def stream_deposit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on customers who deposit three or more times within 24 hours."""
    warehouse = _replay_feed(
        Warehouse.scratch(spark), data_dir, activity.alert_on_deposits
    )
    return warehouse.read(activity.DEPOSIT_ALERTS)


def stream_play_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each customer's bets in the feed into play sessions."""
    warehouse = _replay_feed(
        Warehouse.scratch(spark), data_dir, sessions.track_sessions
    )
    return cast_decimals_to_double(warehouse.read(sessions.SESSIONS))


def stream_bets_after_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bets received within 24 hours after a customer was flagged."""
    warehouse = _replay_feed(
        Warehouse.scratch(spark), data_dir, flag_watch.watch_flagged_customers
    )
    return warehouse.read(flag_watch.BETS_AFTER_FLAG)
