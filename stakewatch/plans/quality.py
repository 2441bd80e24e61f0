"""Data quality checks for issues that distort the silver, gold and feature tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stakewatch.functions.columns import named_columns
from stakewatch.functions.dates import try_parse_date
from stakewatch.functions.events import (
    IS_BET,
    IS_DEPOSIT,
    IS_FLAG,
    IS_KNOWN_EVENT,
    IS_MONEY_EVENT,
    IS_REGISTRATION,
    IS_WITHDRAWAL,
)
from stakewatch.functions.money import cast_decimals_to_double, total
from stakewatch.schemas import EVENT_COLUMNS

_TRANSACTION_AMOUNT = f"""CASE WHEN {IS_BET} THEN wager_amount WHEN {IS_DEPOSIT} THEN deposit_amount
    WHEN {IS_WITHDRAWAL} THEN withdrawal_amount END"""
_BALANCE_CHANGE = f"""CASE WHEN {IS_BET} THEN win_loss_amount WHEN {IS_DEPOSIT} THEN deposit_amount
    WHEN {IS_WITHDRAWAL} THEN -withdrawal_amount END"""
_ROW_CHECKS = {
    "bad_date": f"{try_parse_date()} IS NULL",
    "no_transaction_id": f"{IS_MONEY_EVENT} AND date_transaction_id IS NULL",
    "bad_amount": f"{IS_MONEY_EVENT} AND ({_TRANSACTION_AMOUNT} >= 0) IS NOT TRUE",
    "balance_mismatch": f"ending_balance - initial_balance != {_BALANCE_CHANGE}",
}


def event_quality_report(events: DataFrame) -> DataFrame:
    """Count the rows failing each check by event type. Unknown types are grouped as 'other'."""
    per_customer = (
        events.groupBy(*EVENT_COLUMNS)
        .agg(*named_columns(copies="count(*)"))
        .groupBy(
            "customer_id",
            *named_columns(event_group=f"if({IS_KNOWN_EVENT}, event_type, 'other')"),
        )
        .agg(
            *named_columns(
                events="sum(copies)",
                repeats="sum(copies - 1)",
                registers=f"any({IS_REGISTRATION} IS TRUE)",
                **{
                    name: total("copies", where=condition)
                    for name, condition in _ROW_CHECKS.items()
                },
            )
        )
    )
    # Each customer's window partition has only one row per event group.
    is_registered = "max(registers) OVER (PARTITION BY customer_id)"
    return (
        per_customer.select("*", *named_columns(registered=is_registered))
        .groupBy("event_group")
        .agg(
            *named_columns(
                row_count="sum(events)",
                repeated_rows="sum(repeats)",
                no_customer=total("events", where="customer_id IS NULL"),
                unregistered=total(
                    "events", where="customer_id IS NOT NULL AND NOT registered"
                ),
                **{name: f"sum({name})" for name in _ROW_CHECKS},
            )
        )
    )


def find_key_violations(
    df: DataFrame, keys: Sequence[str], value_columns: Sequence[str] = ()
) -> DataFrame:
    """Find primary key violations: null or duplicate values of ``keys``.

    ``variants`` counts the distinct combinations of ``value_columns`` per key, which distinguishes
    exact duplicates from conflicting records.
    """
    has_null = " OR ".join(f"{key} IS NULL" for key in keys)
    violation = (
        f"if({has_null}, 'null_key', if(sum(copies) > 1, 'duplicate_key', NULL))"
    )
    return (
        df.groupBy(*keys, *value_columns)
        .agg(*named_columns(copies="count(*)"))
        .groupBy(*keys)
        .agg(
            *named_columns(
                violation=violation, row_count="sum(copies)", variants="count(*)"
            )
        )
        .filter("violation IS NOT NULL")
    )


def layer_reconciliation(events: DataFrame) -> DataFrame:
    """Find customers whose wager or deposit totals differ across silver, gold and feature tables.

    All three layers are derived from one rollup. Silver contains each event once, gold repeats a
    day once per flag, and the feature table repeats the gold totals once per registration.
    """
    amounts = {
        "wagered": total("wager_amount", where=IS_BET),
        "deposited": total("deposit_amount", where=IS_DEPOSIT),
    }
    # Flags with a null date cannot be matched to a day, so they do not duplicate any amounts.
    repeat_count = f"if(date IS NULL, 1, greatest(count_if({IS_FLAG}), 1))"
    layer_formulas = {
        "silver": "sum({})",
        "gold": "sum({} * copies)",
        "feature": "sum({} * copies) * sum(registrations)",
    }
    layer_totals = {
        f"{layer}_{m}": formula.format(m)
        for m in amounts
        for layer, formula in layer_formulas.items()
    }
    return cast_decimals_to_double(
        events.filter(f"{IS_KNOWN_EVENT} AND customer_id IS NOT NULL")
        .groupBy("customer_id", "date")
        .agg(
            *named_columns(
                **amounts,
                copies=repeat_count,
                registrations=f"count_if({IS_REGISTRATION})",
            )
        )
        .groupBy("customer_id")
        .agg(*named_columns(**layer_totals))
        .filter(
            " OR ".join(
                f"silver_{m} != gold_{m} OR gold_{m} != feature_{m}" for m in amounts
            )
        )
    )
