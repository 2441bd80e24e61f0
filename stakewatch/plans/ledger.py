"""Account ledger audits: balance discontinuities, sequence gaps and month-end balances."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakewatch.functions.columns import named_columns
from stakewatch.functions.dates import truncate_to_month
from stakewatch.functions.events import IS_MONEY_EVENT
from stakewatch.operators.lineage import checkpoint
from stakewatch.operators.sequences import with_previous
from stakewatch.plans.transactions import (
    POSITION_COLUMNS,
    distinct_transactions,
    select_sequenced_events,
)


def balance_breaks(events: DataFrame) -> DataFrame:
    """Find transactions whose opening balance differs from the previous closing balance."""
    balance_columns = ("initial_balance", "ending_balance")
    transactions = distinct_transactions(
        events.filter(IS_MONEY_EVENT), *balance_columns
    )
    order_by = ["date_transaction_id", *balance_columns]
    return (
        with_previous(transactions, ["customer_id"], ["day", "block"], order_by)
        .filter("initial_balance != previous.ending_balance")
        .selectExpr(
            *POSITION_COLUMNS,
            *balance_columns,
            "previous.ending_balance AS previous_balance",
            "double(initial_balance - previous.ending_balance) AS difference",
        )
    )


def transaction_gaps(events: DataFrame) -> DataFrame:
    """Find ranges of missing transaction IDs between 1 and each customer-day's highest ID.

    IDs are packed into 64-bit bitmaps before the shuffle. Only bitmaps with fewer set bits than
    expected are unpacked.
    """
    id_column = "date_transaction_id"
    bitmaps = (
        select_sequenced_events(events.filter(f"{IS_MONEY_EVENT} AND {id_column} >= 1"))
        .groupBy("customer_id", "day", *named_columns(word=f"{id_column} div 64"))
        .agg(
            *named_columns(
                seen=f"bit_or(shiftleft(1L, {id_column} % 64))",
                highest=f"max({id_column})",
            )
        )
    )
    previous_max_id = (
        "lag(highest, 1, 0) OVER (PARTITION BY customer_id, day ORDER BY word)"
    )
    present_ids = (
        "filter(sequence(int(word * 64), highest), n -> bit_get(seen, n % 64) = 1)"
    )
    adjacent_pairs = "inline(arrays_zip(array_prepend(numbers, before), numbers)) AS (previous, present)"
    return (
        bitmaps.select("*", *named_columns(before=previous_max_id))
        .filter("bit_count(seen) < highest - before")
        .select("*", *named_columns(numbers=present_ids))
        .selectExpr("customer_id", "day", adjacent_pairs)
        .filter("present - previous > 1")
        .selectExpr(
            "customer_id",
            "day",
            "previous + 1 AS first_missing",
            "present - 1 AS last_missing",
            "present - previous - 1 AS missing",
        )
    )


def month_end_balances(events: DataFrame) -> DataFrame:
    """Return each account's closing balance for every month in which the site had transactions.

    Balances are forward-filled for inactive accounts. Spark applies the rank limit before the
    shuffle, so each task emits one row per account and month.
    """
    recency_rank = """row_number() OVER (PARTITION BY customer_id, active_month
        ORDER BY day DESC, date_transaction_id DESC, ending_balance DESC)"""
    closing_balances = checkpoint(
        select_sequenced_events(
            events.filter(f"{IS_MONEY_EVENT} AND ending_balance IS NOT NULL"),
            "ending_balance",
        )
        .select("*", *named_columns(active_month=truncate_to_month()))
        .select("*", *named_columns(from_last=recency_rank))
        .filter("from_last = 1")
    )
    # A single array is safe here: it has at most one element per calendar month.
    report_months = closing_balances.agg(
        F.expr("sort_array(collect_set(active_month))")
    ).scalar()
    next_active_month = (
        "lead(active_month) OVER (PARTITION BY customer_id ORDER BY active_month)"
    )
    start_index = "int(array_position(months, active_month))"
    end_index = (
        "coalesce(int(array_position(months, next_active_month)), size(months) + 1)"
    )
    return (
        closing_balances.select(
            "*", *named_columns(next_active_month=next_active_month)
        )
        .withColumn("months", report_months)
        .selectExpr(
            "customer_id",
            f"explode(slice(months, {start_index}, {end_index} - {start_index})) AS month",
            "ending_balance AS balance",
            "day AS last_day",
        )
    )
