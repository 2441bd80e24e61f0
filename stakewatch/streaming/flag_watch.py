"""Detect bets placed soon after a customer was flagged as high risk."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stakewatch.functions.events import IS_BET, IS_FLAG
from stakewatch.operators.lineage import cached
from stakewatch.operators.partitions import (
    BY_DAY,
    filter_partitions,
    collect_partition_values,
    with_period,
)
from stakewatch.sources.warehouse import Warehouse
from stakewatch.streaming.runner import for_each_batch
from stakewatch.streaming.sinks import append_batch

BETS_AFTER_FLAG = "bets_after_flag"
WATCHED_DELIVERIES = "watched_deliveries"

_HOUR = "unix_date(CAST(received_at AS DATE)) * 24 + hour(received_at)"


def join_bets_after_flags(
    flags_df: DataFrame, bets_df: DataFrame, hours: int
) -> DataFrame:
    """Join each flag to the same customer's bets received within ``hours`` after it.

    The join key is customer and hour bucket. Flags are few, so each is exploded into the hours it
    covers. This spreads skewed accounts across tasks and avoids comparing bets with flags that are
    far apart in time.
    """
    hourly_flags_df = flags_df.filter(IS_FLAG).selectExpr(
        "delivery_id AS flag_delivery_id",
        "customer_id",
        "received_at AS flagged_at",
        f"explode(sequence({_HOUR}, {_HOUR} + {hours})) AS hour",
    )
    hourly_bets_df = bets_df.filter(IS_BET).selectExpr("*", f"{_HOUR} AS hour")
    return (
        hourly_bets_df.join(hourly_flags_df, ["customer_id", "hour"])
        .filter(
            f"received_at > flagged_at AND received_at <= flagged_at + INTERVAL {hours} HOURS"
        )
        .selectExpr(
            "flag_delivery_id",
            "delivery_id AS bet_delivery_id",
            "customer_id",
            "flagged_at",
            "received_at AS bet_at",
            "game_type",
            "wager_amount",
        )
    )


def watch_flagged_customers(
    warehouse: Warehouse, feed_df: DataFrame, every: str | None = None, hours: int = 24
) -> StreamingQuery:
    """Append a row for each flag and bet within ``hours`` after it, even if read out of order."""
    window_days = math.ceil(hours / 24)
    day_offsets_expr = f"explode(sequence(-{window_days}, {window_days})) AS shift"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            batch_with_id_df = batch_df.selectExpr("*", f"{batch_id}L AS batch_id")
            append_batch(
                warehouse, WATCHED_DELIVERIES, batch_with_id_df, batch_id, [BY_DAY]
            )
            day_offsets_df = batch_df.selectExpr("received_at", day_offsets_expr)
            days_df = with_period(
                day_offsets_df, BY_DAY, "CAST(received_at AS DATE) + shift"
            )
            stored_df = warehouse.read_partitioned(WATCHED_DELIVERIES)
            candidates_df = filter_partitions(
                stored_df, BY_DAY, collect_partition_values(days_df, BY_DAY)
            )
            prior_df, new_df = (
                candidates_df.filter(f"batch_id {op} {batch_id}") for op in ("<", "=")
            )
            new_flag_bets_df = join_bets_after_flags(new_df, candidates_df, hours)
            prior_flag_bets_df = join_bets_after_flags(prior_df, new_df, hours)
            append_batch(
                warehouse,
                BETS_AFTER_FLAG,
                new_flag_bets_df.union(prior_flag_bets_df),
                batch_id,
            )

    flags_and_bets_df = feed_df.filter(
        f"({IS_FLAG} OR {IS_BET}) AND customer_id IS NOT NULL"
    ).select(
        "delivery_id",
        "received_at",
        "customer_id",
        "event_type",
        "game_type",
        "wager_amount",
    )
    stream_df = with_period(flags_and_bets_df, BY_DAY, "received_at")
    return for_each_batch(warehouse, BETS_AFTER_FLAG, stream_df, process_batch, every)
