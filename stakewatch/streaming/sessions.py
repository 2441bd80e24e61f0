"""Sessionization: group each customer's bets into play sessions by inactivity gap."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stakewatch.functions.columns import named_columns
from stakewatch.functions.events import IS_BET
from stakewatch.functions.money import total
from stakewatch.operators.lineage import cached
from stakewatch.operators.partitions import BY_DAY, with_period
from stakewatch.sources.warehouse import Warehouse
from stakewatch.streaming.runner import for_each_batch

SESSIONS = "play_sessions"
SESSION_KEY = ("customer_id", "session_start")


def _build_partial_sessions(bets_df: DataFrame, gap: str) -> DataFrame:
    """Pre-aggregate bets by customer and tumbling window of length ``gap``.

    Bets in the same window always belong to the same session. This reduces even a high-volume
    account, such as a shared terminal, to a few dozen rows per day.
    """
    aggregations = named_columns(
        session_start="min(received_at)",
        session_end="max(received_at)",
        bets="count(*)",
        wagered=total("wager_amount"),
        net_loss=total("-win_loss_amount"),
    )
    return (
        bets_df.groupBy("customer_id", F.window("received_at", gap))
        .agg(*aggregations)
        .drop("window")
    )


def _merge_sessions(sessions_df: DataFrame, gap: str) -> DataFrame:
    """Merge each customer's sessions that overlap or are at most ``gap`` apart."""
    window_spec = "PARTITION BY customer_id ORDER BY session_start"
    prev_max_end = f"max(session_end) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    merged_df = (
        sessions_df.select(
            "*",
            *named_columns(
                after_pause=f"session_start > {prev_max_end} + INTERVAL {gap}"
            ),
        )
        .select(
            "*", *named_columns(number=f"count_if(after_pause) OVER ({window_spec})")
        )
        .groupBy("customer_id", "number")
        .agg(
            *named_columns(
                session_start="min(session_start)",
                session_end="max(session_end)",
                bets="sum(bets)",
                wagered="sum(wagered)",
                net_loss="sum(net_loss)",
            )
        )
        .drop("number")
    )
    return with_period(merged_df, BY_DAY, "session_end")


def _find_mergeable_sessions(
    stored_df: DataFrame, partial_df: DataFrame, gap: str
) -> DataFrame:
    """Return the stored sessions that may merge with the new partial sessions.

    Sessions are partitioned by end date, so partition pruning skips those that ended too early.
    """
    bounds_df = partial_df.groupBy("customer_id").agg(
        *named_columns(
            earliest=f"min(session_start) - INTERVAL {gap}",
            latest=f"max(session_end) + INTERVAL {gap}",
        )
    )
    days_df = with_period(partial_df, BY_DAY, f"session_start - INTERVAL {gap}")
    first_day = days_df.selectExpr(f"coalesce(min({BY_DAY}), 99999999)").first()[0]
    return (
        stored_df.filter(f"{BY_DAY} >= {first_day}")
        .join(bounds_df, "customer_id")
        .filter("session_end >= earliest AND session_start <= latest")
        .drop("earliest", "latest")
    )


def track_sessions(
    warehouse: Warehouse,
    feed_df: DataFrame,
    every: str | None = None,
    gap: str = "30 minutes",
) -> StreamingQuery:
    """Maintain the sessions table, including open sessions. A late bet may merge two sessions."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(_build_partial_sessions(batch_df, gap)) as partial_df:
            candidates_df = _find_mergeable_sessions(
                warehouse.read_partitioned(SESSIONS), partial_df, gap
            )
            merged_df = _merge_sessions(
                candidates_df.drop(BY_DAY).unionByName(partial_df), gap
            )
            warehouse.change(
                SESSIONS, merged_df, candidates_df.select(*SESSION_KEY), batch_id
            )
        warehouse.compact_if_due(SESSIONS)

    bets_df = feed_df.filter(f"{IS_BET} AND customer_id IS NOT NULL").select(
        "customer_id", "received_at", "wager_amount", "win_loss_amount"
    )
    warehouse.create(
        SESSIONS, _merge_sessions(_build_partial_sessions(bets_df, gap), gap), [BY_DAY]
    )
    return for_each_batch(warehouse, SESSIONS, bets_df, process_batch, every)
