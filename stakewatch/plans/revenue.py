"""Commercial reports: customer spend, daily KPIs, revenue by game and cohort retention."""

from pyspark.sql import DataFrame

from stakewatch.functions.columns import named_columns
from stakewatch.functions.dates import truncate_to_month, try_parse_date
from stakewatch.functions.events import IS_BET
from stakewatch.functions.money import cast_decimals_to_double, total
from stakewatch.plans.facts import HAS_CUSTOMER_AND_DAY, roll_up

SPEND_COLUMNS = ("wagered", "net_loss", "deposited", "withdrawn")
MONTH_KEY = ("customer_id", "month")


def customer_spend(facts: DataFrame) -> DataFrame:
    """Return each customer's total wagers, net loss, deposits and withdrawals."""
    spend = roll_up(
        facts.filter("transacted AND customer_id IS NOT NULL"), "customer_id"
    )
    return cast_decimals_to_double(
        spend.selectExpr(
            "customer_id", *SPEND_COLUMNS, "deposited - withdrawn AS net_deposited"
        )
    )


def monthly_spend(facts: DataFrame) -> DataFrame:
    """Return spend totals for each customer-month that has a transaction."""
    dated_facts = facts.filter(f"transacted AND {HAS_CUSTOMER_AND_DAY}")
    customer_months = roll_up(
        dated_facts, "customer_id", *named_columns(month=truncate_to_month())
    )
    return cast_decimals_to_double(customer_months.select(*MONTH_KEY, *SPEND_COLUMNS))


def daily_kpis(facts: DataFrame) -> DataFrame:
    """Return daily active, new and flagged customer counts, bets, wagers, revenue and cash flow."""
    customer_days = roll_up(
        facts.filter("(transacted OR registered OR flagged) AND day IS NOT NULL"),
        "customer_id",
        "day",
    )
    sign_ups = (
        facts.filter(f"registered AND {HAS_CUSTOMER_AND_DAY}")
        .groupBy("customer_id")
        .agg(*named_columns(day="min(day)", is_new="true"))
    )
    kpis = named_columns(
        active_customers="count(if(transacted, customer_id, NULL))",
        new_customers="count(is_new)",
        flagged_customers="count(if(flagged, customer_id, NULL))",
        bets="sum(bets)",
        wagered="sum(wagered)",
        gross_revenue="sum(net_loss)",
        deposited="sum(deposited)",
        withdrawn="sum(withdrawn)",
    )
    combined = customer_days.unionByName(sign_ups, allowMissingColumns=True)
    return cast_decimals_to_double(combined.groupBy("day").agg(*kpis))


def game_revenue_rollup(events: DataFrame) -> DataFrame:
    """Aggregate players, wagers, revenue and margin by month and game.

    The result includes subtotals and a grand total. Bets are pre-aggregated to one row per player,
    month and game before the cube expands them into grouping sets.
    """
    per_player = (
        events.filter(IS_BET)
        .groupBy(
            *named_columns(month=truncate_to_month(try_parse_date())),
            "game_type",
            "customer_id",
        )
        .agg(
            *named_columns(
                bets="count(*)", wagered="sum(wager_amount)", won="sum(win_loss_amount)"
            )
        )
    )
    cube = per_player.cube("month", "game_type").agg(
        *named_columns(
            level="elt(int(grouping_id()) + 1, 'month_game', 'month', 'game', 'total')",
            bets="sum(bets)",
            players="count(DISTINCT customer_id)",
            wagered=total("wagered"),
            gross_revenue=total("-won"),
        )
    )
    return cast_decimals_to_double(cube).selectExpr(
        "level", "* EXCEPT (level)", "try_divide(gross_revenue, wagered) AS margin"
    )


def cohort_retention(facts: DataFrame) -> DataFrame:
    """Compute bettor retention and amount wagered by month for each monthly sign-up cohort."""
    filtered_facts = facts.filter(f"(played OR registered) AND {HAS_CUSTOMER_AND_DAY}")
    cohort_month = "min(if(registered, month, NULL)) OVER (PARTITION BY customer_id)"
    cohort_activity = (
        roll_up(
            filtered_facts, "customer_id", *named_columns(month=truncate_to_month())
        )
        .select("*", *named_columns(cohort_month=cohort_month))
        .filter("month >= cohort_month")
        .groupBy(
            "cohort_month",
            *named_columns(months_since="int(months_between(month, cohort_month))"),
        )
        .agg(
            *named_columns(
                members="count(*)", bettors="count_if(played)", wagered="sum(wagered)"
            )
        )
    )
    # Month 0 gives the full cohort size because every member has a registration in that month.
    cohort_size = (
        "max(if(months_since = 0, members, NULL)) OVER (PARTITION BY cohort_month)"
    )
    return (
        cohort_activity.select("*", *named_columns(cohort_size=cohort_size))
        .filter("bettors > 0")
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "bettors",
            *named_columns(
                retention="bettors / cohort_size", wagered="double(wagered)"
            ),
        )
    )
