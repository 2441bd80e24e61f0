"""Skew-resistant lag and next-value lookups that avoid sorting a whole key in one task.

``block_cols`` split each key's rows into contiguous blocks, so that rows sort by ``block_cols`` and
then ``order_cols``. Window functions run within each block, and only one or two rows per block
feed a second window across the key's blocks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    block_cols: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """Add ``previous``: a struct of the preceding row's ``order_cols``, null for a key's first row.

    Rows must be unique on the combination of ``keys``, ``block_cols`` and ``order_cols``.
    """
    block_window = Window.partitionBy(*keys, *block_cols).orderBy(*order_cols)
    key_window = Window.partitionBy(*keys).orderBy(*block_cols, *order_cols)
    previous = F.lag(F.struct(*order_cols))
    lagged = df.withColumns(
        {
            "previous": previous.over(block_window),
            "_last": F.expr("lead(false, 1, true)").over(block_window),
        }
    )
    block_first_rows = (
        lagged.filter("previous IS NULL OR _last")
        .withColumn("_linked", previous.over(key_window))
        .filter("previous IS NULL")
        .selectExpr(*df.columns, "_linked AS previous")
    )
    return (
        lagged.filter("previous IS NOT NULL")
        .drop("_last")
        .unionByName(block_first_rows)
    )


def with_next_value(
    df: DataFrame,
    keys: Sequence[str],
    block_cols: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
) -> DataFrame:
    """Add ``next_value``: the first non-null ``value_col`` among the key's later rows.

    Applied to the union of two inputs, this is a forward as-of join. Key and block columns must
    not be null.
    """
    block_keys = [*keys, *block_cols]

    def next_non_null(
        column: str, partition_by: Sequence[str], order_by: Sequence[str]
    ):
        desc_window = Window.partitionBy(*partition_by).orderBy(*map(F.desc, order_by))
        return F.last(column, True).over(
            desc_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    first_value = f"min_by({value_col}, struct({', '.join(order_cols)})) FILTER (WHERE {value_col} IS NOT NULL)"
    next_block_values = (
        df.groupBy(*block_keys)
        .agg(F.expr(f"{first_value} AS _opening"))
        .select(
            *block_keys, next_non_null("_opening", keys, block_cols).alias("_beyond")
        )
    )
    return (
        df.withColumn("_inside", next_non_null(value_col, block_keys, order_cols))
        .join(next_block_values, block_keys)
        .selectExpr(*df.columns, "coalesce(_inside, _beyond) AS next_value")
    )
