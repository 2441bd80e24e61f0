"""Reconcile a subset of a stored table with its desired state."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stakewatch.functions.columns import named_columns
from stakewatch.operators.joins import rows_in
from stakewatch.operators.lineage import materialized
from stakewatch.operators.repeat import repeat_rows
from stakewatch.sources.warehouse import Warehouse


def reconcile(
    warehouse: Warehouse,
    table: str,
    existing: DataFrame,
    desired: DataFrame,
    keys: Sequence[str],
    delete_condition: str = "true",
) -> None:
    """Replace the ``existing`` rows of ``table`` with the ``desired`` rows.

    ``existing`` must contain all of the table's rows for the affected ``keys``, which need not be
    unique. Unchanged keys are not rewritten, so the operation is idempotent. If a key loses a row,
    all of its rows are deleted and the retained ones are reinserted. Keys that do not satisfy
    ``delete_condition`` are insert-only.
    """
    columns = existing.columns
    row_counts = (
        existing.selectExpr("*", "true AS is_stored")
        .unionByName(desired.selectExpr(*columns, "false AS is_stored"))
        .groupBy(*columns)
        .agg(*named_columns(had="count_if(is_stored)", needs="count_if(NOT is_stored)"))
    )
    with materialized(row_counts) as counts:
        delete_keys = counts.filter(f"needs < had AND {delete_condition}").select(*keys)
        new_rows = counts.selectExpr(*columns, "needs - had AS copies")
        reinserts = rows_in(counts, delete_keys, keys).selectExpr(
            *columns, "least(needs, had) AS copies"
        )
        inserts = repeat_rows(
            new_rows.unionByName(reinserts).filter("copies > 0"), "copies"
        )
        warehouse.change(table, inserts, delete_keys)
