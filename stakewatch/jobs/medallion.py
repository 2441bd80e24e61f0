"""Medallion pipeline: raw CSV files to bronze, five silver tables and gold daily activity."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame

from stakewatch.functions.columns import named_columns
from stakewatch.functions.money import MONEY_TOTAL, cast_decimals_to_double, total
from stakewatch.operators.lineage import materialized
from stakewatch.operators.partitions import with_period
from stakewatch.plans import gold, silver
from stakewatch.schemas import EVENT_COLUMNS
from stakewatch.session import run_concurrently
from stakewatch.sources.raw_csv import judge_lines, read_raw_events
from stakewatch.sources.records import from_records
from stakewatch.sources.warehouse import Warehouse, rebalance_for_write

BRONZE_TABLE = "bronze_clickstream"
GOLD_TABLE = "gold_daily_activity"
QUARANTINE_TABLE = "quarantined_lines"
CLEAN_TABLE = "clean_clickstream"
# Tracks the batches merged into bronze, so a late-arriving batch cannot overwrite a newer one.
APPLIED_BATCHES_TABLE = "bronze_applied_deliveries"


def _build_gold(events: DataFrame) -> DataFrame:
    return cast_decimals_to_double(gold.daily_activity(events))


# Maps each table derived from bronze to the transformation that builds it.
DERIVED_TABLES: dict[str, Callable[[DataFrame], DataFrame]] = {
    GOLD_TABLE: _build_gold,
    **{table.name: table.rows for table in silver.TABLES},
}
# Rebalanced before writing, to avoid producing one small file per bronze input split.
_SMALL_SILVER_TABLES = (
    silver.FLAGS.name,
    silver.REGISTRATIONS.name,
    silver.WITHDRAWALS.name,
)
# Too large to reshuffle when bronze is already partitioned by period.
_LARGE_SILVER_TABLES = (silver.BETS.name, silver.DEPOSITS.name)

# Maps each control total to its source column in the event tables and in gold.
_CONTROL_TOTALS = {
    "wagered": ("wager_amount", "total_wagered"),
    "deposited": ("deposit_amount", "total_deposit_amt"),
    "withdrawn": ("withdrawal_amount", "total_withdrawal_amt"),
}


def overwrite_table(
    warehouse: Warehouse, table: str, df: DataFrame, period: str | None = None
) -> DataFrame:
    """Overwrite a table with the dated rows in ``df`` and return the stored table.

    If ``period`` is given, the table is partitioned by it. This costs a shuffle but lets
    :mod:`stakewatch.jobs.incremental` maintain it later. Bronze is then also clustered by customer,
    so looking up a late-arriving event reads only one file in its partition.
    """
    if period is None:
        return warehouse.replace(table, df)
    df_with_period = with_period(df, period)
    if table == BRONZE_TABLE:
        return warehouse.replace(
            table, df_with_period, [period], cluster_by="customer_id"
        )
    return warehouse.replace(
        table, rebalance_for_write(df_with_period, [period]), [period]
    )


def ingest_bronze(
    warehouse: Warehouse, raw_dir: str, period: str | None = None
) -> DataFrame:
    """Overwrite bronze with every line of the raw files, including malformed lines.

    Also clears the applied-batches table, so previously merged batches can be reapplied.
    """
    bronze = overwrite_table(
        warehouse, BRONZE_TABLE, read_raw_events(warehouse.spark, raw_dir), period
    )
    if warehouse.exists(APPLIED_BATCHES_TABLE):
        warehouse.clear(APPLIED_BATCHES_TABLE)
    return bronze


def build_derived_table(
    warehouse: Warehouse, table: str, events: DataFrame, period: str | None = None
) -> DataFrame:
    """Rebuild one silver or gold table from ``events``."""
    df = DERIVED_TABLES[table](events)
    if table in _SMALL_SILVER_TABLES and period is None:
        return warehouse.replace(table, rebalance_for_write(df))
    if table in _LARGE_SILVER_TABLES and period in events.columns:
        return warehouse.replace(table, with_period(df, period), [period])
    return overwrite_table(warehouse, table, df, period)


def refresh_all_tables(
    warehouse: Warehouse, raw_dir: str, period: str | None = None
) -> None:
    """Rebuild all seven tables. The CSV is parsed once; derived tables read from bronze."""
    ingest_bronze(warehouse, raw_dir, period)
    bronze = warehouse.read_partitioned(BRONZE_TABLE)
    run_concurrently(
        warehouse.spark,
        lambda table: build_derived_table(warehouse, table, bronze, period),
        DERIVED_TABLES,
        at_once=len(DERIVED_TABLES),
    )


def compute_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return row counts, distinct customer counts and monetary totals for all seven tables."""
    tables = (BRONZE_TABLE, *DERIVED_TABLES)

    def select_amounts(table: str) -> DataFrame:
        df = warehouse.read(table)
        sources = {
            name: next((column for column in columns if column in df.columns), "NULL")
            for name, columns in _CONTROL_TOTALS.items()
        }
        casts = (
            f"CAST({column} AS {MONEY_TOTAL}) AS {name}"
            for name, column in sources.items()
        )
        return df.selectExpr(f"'{table}' AS table_name", "customer_id", *casts)

    totals = (
        reduce(DataFrame.unionByName, map(select_amounts, tables))
        .groupBy("table_name")
        .agg(
            *named_columns(
                row_count="count(*)",
                customers="count(DISTINCT customer_id)",
                **{name: total(name) for name in _CONTROL_TOTALS},
            )
        )
    )
    names = from_records(
        warehouse.spark, [{"table_name": t} for t in tables], "table_name STRING"
    )
    return cast_decimals_to_double(names.join(totals, "table_name", "left")).fillna(0)


def quarantine_lines(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Write parsed valid lines to the clean table and invalid lines to the quarantine table.

    Returns the quarantine table. Each line is parsed once, and the intermediate result shared by
    both writes keeps the raw text only for invalid lines.
    """
    validated_df = judge_lines(lines).selectExpr(
        "line_id",
        "file_name",
        "if(reason IS NULL, NULL, line) AS line",
        "reason",
        *EVENT_COLUMNS,
    )
    with materialized(validated_df) as materialized_df:
        invalid_df = materialized_df.filter("reason IS NOT NULL").drop(*EVENT_COLUMNS)
        outputs = {
            QUARANTINE_TABLE: rebalance_for_write(invalid_df),
            CLEAN_TABLE: materialized_df.filter("reason IS NULL").drop(
                "line", "reason"
            ),
        }
        quarantine_df, _ = run_concurrently(
            warehouse.spark,
            lambda table: warehouse.replace(table, outputs[table]),
            outputs,
        )
    return quarantine_df
