"""Helpers for starting streaming queries that resume from their checkpoints."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stakewatch.schemas import FEED_SCHEMA, REQUEST_SCHEMA
from stakewatch.sources.warehouse import Warehouse


def stream_feed(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Read a stream of feed deliveries from the Parquet files in ``folder``."""
    return spark.readStream.schema(FEED_SCHEMA).options(**options).parquet(folder)


def stream_requests(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Read a stream of scoring requests from the Parquet files in ``folder``."""
    return spark.readStream.schema(REQUEST_SCHEMA).options(**options).parquet(folder)


def build_checkpointed_writer(
    warehouse: Warehouse, job_name: str, stream_df: DataFrame, every: str | None
) -> DataStreamWriter:
    """Build a stream writer that checkpoints to the warehouse under ``job_name``.

    If ``every`` is a trigger interval such as '1 minute', the query runs until stopped. Otherwise
    it processes the available data and terminates, which suits scheduled runs.
    """
    writer = stream_df.writeStream.option(
        "checkpointLocation", warehouse.path("streams", job_name)
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def for_each_batch(
    warehouse: Warehouse,
    job_name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query. The last micro-batch may be replayed after a restart."""
    return (
        build_checkpointed_writer(warehouse, job_name, stream_df, every)
        .foreachBatch(process_batch)
        .start()
    )
