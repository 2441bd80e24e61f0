"""Datasets for the player-risk dashboard."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame

from stakewatch.functions.columns import named_columns
from stakewatch.functions.money import cast_decimals_to_double, total
from stakewatch.operators.lineage import materialize
from stakewatch.plans import revenue, risk
from stakewatch.plans.customers import first_registrations
from stakewatch.plans.facts import event_facts, roll_up
from stakewatch.session import run_concurrently
from stakewatch.sources.warehouse import Warehouse


def compute_summary_metrics(facts: DataFrame) -> DataFrame:
    """Return one row of customer counts and revenue totals, including flagged-customer revenue."""
    customers = roll_up(facts.filter("customer_id IS NOT NULL"), "customer_id")
    metrics = named_columns(
        registered_customers="count_if(registered)",
        bettors="count_if(played)",
        flagged_customers="count_if(flagged)",
        wagered=total("wagered"),
        gross_revenue=total("net_loss"),
        flagged_revenue=total("net_loss", where="flagged"),
    )
    return cast_decimals_to_double(customers.agg(*metrics))


def refresh_dashboard(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Overwrite the dashboard tables and return their names and stored row counts.

    Events are aggregated by customer and day once, and the result is reused wherever possible.
    """
    daily_facts = materialize(roll_up(event_facts(events), "customer_id", "day"))
    datasets: dict[str, Callable[[], DataFrame]] = {
        "dashboard_game_revenue_rollup": lambda: revenue.game_revenue_rollup(events),
        "dashboard_risk_by_demographics": lambda: risk.risk_by_demographics(
            first_registrations(events), daily_facts
        ),
        "dashboard_loss_concentration": lambda: risk.loss_concentration(daily_facts),
        "dashboard_time_to_first_flag": lambda: risk.time_to_first_flag(daily_facts),
        "dashboard_top_monthly_losses": lambda: risk.top_monthly_losses(daily_facts),
        "dashboard_daily_kpis": lambda: revenue.daily_kpis(daily_facts),
        "dashboard_headline": lambda: compute_summary_metrics(daily_facts),
    }

    def refresh_table(table: str) -> DataFrame:
        stored_df = warehouse.replace(table, datasets[table]())
        return stored_df.agg(
            *named_columns(table_name=f"'{table}'", row_count="count(*)")
        )

    row_counts = run_concurrently(
        warehouse.spark, refresh_table, datasets, at_once=len(datasets)
    )
    return reduce(DataFrame.unionByName, row_counts)
