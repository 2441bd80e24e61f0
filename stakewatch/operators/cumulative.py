"""Exact running totals, ranks and medians over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stakewatch.functions.columns import named_columns
from stakewatch.operators.lineage import checkpoint


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    measures: Sequence[str],
) -> DataFrame:
    """Add ``running_<m>`` (including the current row) and ``total_<m>`` per key for each measure.

    Keys and measures must be non-null, and rows must be unique on ``keys`` and ``order_by``.

    Rows are range-partitioned into roughly equal partitions, regardless of skew. Running totals are
    computed within each partition and offset by the totals of the preceding partitions; the offset
    window processes only one row per key and partition. The data is checkpointed because range
    boundaries are sampled, and both steps must use the same partitioning.
    """
    partitioned = df.repartitionByRange(*keys, *order_by)
    checkpointed = checkpoint(
        partitioned.selectExpr("*", "spark_partition_id() AS _slice")
    )
    partition_keys = [*keys, "_slice"]

    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    preceding_window = f"{partition_clause} ORDER BY _slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    offsets = (
        checkpointed.groupBy(*partition_keys)
        .agg(*named_columns(**{m: f"sum({m})" for m in measures}))
        .selectExpr(
            *partition_keys,
            *(
                f"coalesce(sum({m}) OVER ({preceding_window}), 0) AS running_{m}"
                for m in measures
            ),
            *(f"sum({m}) OVER ({partition_clause}) AS total_{m}" for m in measures),
        )
    )
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        checkpointed.join(offsets, partition_keys)
        .withColumns(
            {
                f"running_{m}": F.col(f"running_{m}") + F.sum(m).over(running_window)
                for m in measures
            }
        )
        .drop("_slice")
    )


def weighted_median(value: str, weight: str) -> str:
    """Build a SQL aggregate for the exact weighted median.

    Each row represents ``weight`` observations; for an even total, the middle two are averaged.
    Apply :func:`with_running_totals` to ``weight`` first, in ascending order of ``value``.
    """
    lower = f"min(if(2 * running_{weight} >= total_{weight}, {value}, NULL))"
    upper = f"min(if(2 * running_{weight} > total_{weight}, {value}, NULL))"
    return f"({lower} + {upper}) / 2"
