"""Partition buckets into bounded-size tiles for pairwise row comparison.

Buckets with more than ``block_rows`` rows are hash-partitioned into blocks, and each pair of blocks
forms a tile that can be processed independently. Every pair of rows in a bucket is compared in
exactly one tile, and no task has to hold an entire large bucket.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakewatch.operators.lineage import materialize

TILE_KEYS = ("bucket", "low", "high")


def partition_into_tiles(df: DataFrame, block_rows: int) -> DataFrame:
    """Assign rows to tiles by ``bucket`` and ``node``. Each tile is contiguous within a partition.

    A tile contains blocks ``low`` and ``high`` of its bucket, and ``block`` identifies each row's
    block. Callers should compare rows within the block if ``low == high``, and across the two
    blocks otherwise. ``df`` is read twice.
    """
    block_counts = df.groupBy("bucket").agg(_num_blocks(block_rows).alias("blocks"))
    return _repartition_by_tile(
        df.join(materialize(block_counts.filter("blocks > 1")), "bucket", "left")
        .fillna({"blocks": 1})
        .withColumn("block", F.pmod(F.hash("node"), "blocks"))
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .drop("blocks")
    )


def partition_into_cross_family_tiles(
    df: DataFrame, block_rows: int, load: str | None = None
) -> DataFrame:
    """Like :func:`partition_into_tiles`, but skip pairs of rows with the same nonzero ``family``.

    Each family gets its own blocks, and a bucket is expected to have few families. Regardless of a
    family's size, its rows are replicated only once per block of the other families. ``load``
    optionally names a column of row weights to use instead of row counts.
    """
    family_blocks = (
        df.groupBy("bucket", "family")
        .agg(_num_blocks(block_rows, load).alias("own"))
        .selectExpr(
            "*",
            "int(sum(own) OVER (PARTITION BY bucket ORDER BY family)) - own AS before",
            "int(sum(own) OVER (PARTITION BY bucket)) AS blocks",
        )
    )
    return _repartition_by_tile(
        df.join(
            materialize(family_blocks.filter("blocks > 1")),
            ["bucket", "family"],
            "left",
        )
        .fillna({"own": 1, "before": 0, "blocks": 1})
        .withColumn("block", F.expr("before + pmod(hash(node), own)"))
        .withColumn("skipped", F.expr("if(family = 0, 0, own)"))
        .filter("blocks > skipped")
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - skipped - 1)")))
        .withColumn("other", F.expr("if(other < before, other, other + skipped)"))
        .drop("own", "before", "blocks", "skipped")
    )


def _num_blocks(block_rows: int, load: str | None = None) -> Column:
    return F.ceil((F.sum(load) if load else F.count("*")) / block_rows).cast("int")


def _repartition_by_tile(df: DataFrame) -> DataFrame:
    return (
        df.withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .drop("other")
        .repartition(*TILE_KEYS)
        .sortWithinPartitions(*TILE_KEYS)
    )


def find_run_starts(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Return the start index of each run of equal ``keys``. ``table`` must not be empty."""
    key_changed = np.zeros(table.num_rows - 1, bool)
    for key in keys:
        values = table[key].to_numpy()
        key_changed |= values[1:] != values[:-1]
    return np.flatnonzero(np.concatenate([[True], key_changed]))


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Regroup sorted batches so that rows with equal ``keys`` end up in the same table."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*pending, batch])
        if last_run_start := find_run_starts(table, keys)[-1]:
            yield table[:last_run_start]
        pending = table[last_run_start:].to_batches()
    if pending:
        yield pa.Table.from_batches(pending)
