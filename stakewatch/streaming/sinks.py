"""Idempotent micro-batch sinks that are safe to replay after a restart.

Each batch writes only its own rows. A table is compacted once these deltas outgrow the base data.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stakewatch.operators.joins import rows_not_in
from stakewatch.operators.lineage import cached
from stakewatch.operators.partitions import KeyFilter, get_period_column
from stakewatch.sources.warehouse import Warehouse
from stakewatch.streaming.runner import build_checkpointed_writer


def start_upsert_stream(
    warehouse: Warehouse,
    table: str,
    agg_df: DataFrame,
    keys: Sequence[str],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that upserts the updated rows of a streaming aggregation into a table."""
    warehouse.create(table, agg_df, [get_period_column(agg_df)])

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(batch_df):
            warehouse.change(table, batch_df, batch_df.select(*keys))
        warehouse.compact_if_due(table)

    writer = build_checkpointed_writer(warehouse, table, agg_df, trigger_interval)
    return writer.outputMode("update").foreachBatch(upsert_batch).start()


def append_batch(
    warehouse: Warehouse,
    table: str,
    rows: DataFrame,
    batch_id: int,
    partition_by: Sequence[str] = (),
) -> None:
    """Append ``rows`` to a table, creating it if needed. Already written batches are skipped."""
    warehouse.create(table, rows, partition_by)
    warehouse.change(table, rows, batch=batch_id)
    warehouse.compact_if_due(table)


def unseen(rows: DataFrame, existing_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Anti-join ``rows`` against ``existing_df``, a much larger table partitioned by period.

    ``rows`` must be cached and distinct. The table is filtered by ``keys`` first, so only the
    matching rows are compared on all columns of ``rows``.
    """
    key_filter = KeyFilter(rows, keys, get_period_column(existing_df))
    matched_df = key_filter.inside(key_filter.narrowed(existing_df))
    return rows_not_in(
        rows, matched_df.selectExpr(*rows.columns).distinct(), rows.columns
    )
