"""Events as additive measures: the common input of the reports.

Every report accepts facts at any grain from single events up to customer-days, so a job that
builds several reports can roll the events up once and share the result.
"""

from pyspark.sql import Column, DataFrame

from stakewatch.functions.columns import named_columns
from stakewatch.functions.dates import try_parse_date
from stakewatch.functions.events import (
    IS_BET,
    IS_DEPOSIT,
    IS_FLAG,
    IS_MONEY_EVENT,
    IS_REGISTRATION,
    IS_WITHDRAWAL,
)
from stakewatch.functions.money import total

# Filters on these columns reach the scan as filters on ``event_type``.
_INDICATORS = {
    "played": IS_BET,
    "transacted": IS_MONEY_EVENT,
    "registered": IS_REGISTRATION,
    "flagged": IS_FLAG,
}
_AMOUNTS = {
    "bets": f"if({IS_BET}, 1, NULL)",
    "wagered": f"if({IS_BET}, wager_amount, NULL)",
    "net_loss": f"if({IS_BET}, -win_loss_amount, NULL)",
    "deposited": f"if({IS_DEPOSIT}, deposit_amount, NULL)",
    "withdrawn": f"if({IS_WITHDRAWAL}, withdrawal_amount, NULL)",
}

HAS_CUSTOMER_AND_DAY = "customer_id IS NOT NULL AND day IS NOT NULL"


def event_facts(events: DataFrame) -> DataFrame:
    """One fact per event: its customer, its ``day`` if readable, what happened and for how much."""
    return events.select(
        "customer_id", *named_columns(day=try_parse_date(), **_INDICATORS, **_AMOUNTS)
    )


def roll_up(facts: DataFrame, *keys: str | Column) -> DataFrame:
    """Combine facts to one per key. No measure is null, and unused ones are optimised away."""
    marks = {name: f"any({name} IS TRUE)" for name in _INDICATORS}
    # Without the filter, a decimal sum would be rewritten for every null as well.
    amounts = {name: total(name, where=f"{name} IS NOT NULL") for name in _AMOUNTS}
    return facts.groupBy(*keys).agg(*named_columns(**marks, **amounts))
