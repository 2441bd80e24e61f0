"""Exactly-once streaming ingestion into the bronze and silver tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stakewatch.functions.columns import named_columns
from stakewatch.functions.events import IS_KNOWN_EVENT
from stakewatch.functions.money import total
from stakewatch.jobs.medallion import BRONZE_TABLE
from stakewatch.operators.lineage import cached
from stakewatch.operators.partitions import get_period_column, with_period
from stakewatch.plans import silver
from stakewatch.schemas import EVENT_COLUMNS, EVENT_KEY, MONEY
from stakewatch.session import run_concurrently
from stakewatch.sources.warehouse import Warehouse, rebalance_for_write
from stakewatch.streaming.runner import for_each_batch
from stakewatch.streaming.sinks import append_batch, unseen

NEW_EVENTS = "new_events"


def ingest_files(
    warehouse: Warehouse, events_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append rows from incoming CSV files to bronze, ingesting each file exactly once."""
    warehouse.create(BRONZE_TABLE, events_df)
    append_to_bronze = partial(append_batch, warehouse, BRONZE_TABLE)
    return for_each_batch(warehouse, BRONZE_TABLE, events_df, append_to_bronze, every)


def summarise_ingested_files(warehouse: Warehouse) -> DataFrame:
    """Return summary metrics for each file ingested into bronze."""
    aggregations = named_columns(
        row_count="count(*)",
        silver_rows=f"count_if({IS_KNOWN_EVENT})",
        customers="count(DISTINCT customer_id)",
        wagered=f"double({total('wager_amount')})",
    )
    return warehouse.read(BRONZE_TABLE).groupBy("file_name").agg(*aggregations)


def fan_out(
    warehouse: Warehouse, feed_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append each delivery to the silver table for its event type, reading the feed only once."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def write_table(table: silver.SilverTable) -> None:
            append_batch(
                warehouse, table.name, table.rows(batch_df, "delivery_id"), batch_id
            )

        with cached(batch_df):
            run_concurrently(
                warehouse.spark, write_table, silver.TABLES, at_once=len(silver.TABLES)
            )

    return for_each_batch(
        warehouse, "silver", feed_df.filter(IS_KNOWN_EVENT), process_batch, every
    )


def routed_deliveries(warehouse: Warehouse) -> DataFrame:
    """Union the deliveries in the five silver tables, with their table name and amount."""
    silver_dfs = (
        warehouse.read(table.name).selectExpr(
            "delivery_id",
            f"'{table.name}' AS table_name",
            "customer_id",
            "date",
            f"CAST({table.amount or 'NULL'} AS {MONEY}) AS amount",
        )
        for table in silver.TABLES
    )
    return reduce(DataFrame.unionByName, silver_dfs)


def drop_resends(
    warehouse: Warehouse, feed_df: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append events to ``new_events``, deduplicated against both that table and bronze.

    Bronze must be partitioned by period. A duplicate has the same date and customer as the original,
    so however late it arrives, only that customer's files in that partition are scanned.
    """
    period = get_period_column(warehouse.read_partitioned(BRONZE_TABLE))
    stream_df = with_period(feed_df.selectExpr(*EVENT_COLUMNS), period)
    warehouse.create(NEW_EVENTS, stream_df, [period])

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        bronze_df, emitted_df = map(
            warehouse.read_partitioned, (BRONZE_TABLE, NEW_EVENTS)
        )
        with cached(batch_df.distinct()) as distinct_df:
            new_events_df = unseen(
                distinct_df, bronze_df.unionByName(emitted_df), EVENT_KEY
            )
            warehouse.append(
                NEW_EVENTS, rebalance_for_write(new_events_df, [period]), [period]
            )

    return for_each_batch(warehouse, NEW_EVENTS, stream_df, process_batch, every)
