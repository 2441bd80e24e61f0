"""Replicate rows according to a count column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

COPIES_PER_CHUNK = 1000


def repeat_rows(
    rows: DataFrame,
    copies: str,
    keys: Sequence[str] = (),
    chunk: int = COPIES_PER_CHUNK,
) -> DataFrame:
    """Repeat each row by the positive count in its ``copies`` column, then drop that column.

    Large counts are split into chunks and rebalanced before being exploded, so no single task emits
    all copies of a row. The same shuffle evens out output file sizes. It hashes whole rows by
    default; passing ``keys`` hashes only those, which lets Spark prune unused columns.
    """
    chunks = rows.selectExpr(
        "*", f"explode(sequence(0L, {copies} - 1, {chunk})) AS _emitted"
    )
    rebalanced = chunks.hint("rebalance", *(keys or rows.columns), "_emitted")
    size_expr = f"CAST(least({copies} - _emitted, {chunk}) AS INT)"
    exploded = rebalanced.selectExpr(
        "*", f"explode(array_repeat(0, {size_expr})) AS _copy"
    )
    return exploded.drop(copies, "_emitted", "_copy")


def repeat_in_place(
    rows: DataFrame, copies: str, keys: Sequence[str], chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Like :func:`repeat_rows`, but optimised for mostly small counts. Reads ``rows`` twice.

    Each row's first chunk is exploded in its current partition, so only the remainder is shuffled.
    """
    size_expr = f"CAST(least({copies}, {chunk}) AS INT)"
    first_chunk = rows.selectExpr(
        "*", f"explode(array_repeat(0, {size_expr})) AS _copy"
    ).drop(copies, "_copy")
    remainder = rows.filter(f"{copies} > {chunk}").withColumn(
        copies, rows[copies] - chunk
    )
    return first_chunk.unionByName(repeat_rows(remainder, copies, keys, chunk))
