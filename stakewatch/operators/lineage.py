"""Helpers to checkpoint, materialize and cache DataFrames while tolerating executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from stakewatch.sources import files


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder, preserving its partitioning."""
    files.get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder as Parquet and read it back.

    Unlike a checkpoint, the result has accurate size statistics. A later join broadcasts it if it
    is under Spark's threshold, avoiding a shuffle of the other side, and shuffles it otherwise.
    """
    return materialize_in(df, files.create_scratch_folder(df.sparkSession))


def materialize_in(df: DataFrame, folder: str) -> DataFrame:
    """Like :func:`materialize`, but write to a scratch folder that the caller must clean up."""
    df.write.parquet(f"{folder}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")


@contextmanager
def materialized(df: DataFrame) -> Iterator[DataFrame]:
    """Context manager version of :func:`materialize` that deletes the files on exit."""
    folder = files.create_scratch_folder(df.sparkSession)
    try:
        yield materialize_in(df, folder)
    finally:
        files.remove_owned_folder(df.sparkSession, folder)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
