"""Risk reports: customer losses, flag rates and timing, and the impact of deposit limits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakewatch.functions.columns import named_columns
from stakewatch.functions.dates import truncate_to_month
from stakewatch.functions.money import cast_decimals_to_double, total
from stakewatch.operators.cumulative import weighted_median, with_running_totals
from stakewatch.plans.customers import DEMOGRAPHICS, UNKNOWN
from stakewatch.plans.facts import HAS_CUSTOMER_AND_DAY, roll_up


def _lifetime_losses(facts: DataFrame) -> DataFrame:
    filtered_facts = facts.filter("(played OR flagged) AND customer_id IS NOT NULL")
    return roll_up(filtered_facts, "customer_id").select(
        "customer_id", "net_loss", "flagged"
    )


def risk_by_demographics(customers: DataFrame, facts: DataFrame) -> DataFrame:
    """Compute the flag rate and the mean and exact median net loss by gender and age band.

    ``customers`` must have one row per customer and include the demographic columns.
    """
    loss_counts = (
        customers.fillna(UNKNOWN, list(DEMOGRAPHICS))
        .join(_lifetime_losses(facts), "customer_id", "left")
        .groupBy(*DEMOGRAPHICS, *named_columns(loss="coalesce(net_loss, 0)"))
        .agg(*named_columns(people="count(*)", flags="count_if(flagged)"))
    )
    metrics = named_columns(
        customers="sum(people)",
        flagged="sum(flags)",
        flag_rate="sum(flags) / sum(people)",
        mean_net_loss="double(sum(loss * people)) / sum(people)",
        median_net_loss=f"double({weighted_median('loss', 'people')})",
    )
    cumulative = with_running_totals(loss_counts, DEMOGRAPHICS, ["loss"], ["people"])
    return cumulative.groupBy(*DEMOGRAPHICS).agg(*metrics)


def top_monthly_losses(facts: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each month's top customers by net loss, and whether they were flagged by month end.

    Spark applies the rank limit before the shuffle, so each task emits at most ``top_n`` rows per
    month.
    """
    filtered_facts = facts.filter(f"(played OR flagged) AND {HAS_CUSTOMER_AND_DAY}")
    already_flagged = "max(flagged) OVER (PARTITION BY customer_id ORDER BY month)"
    rank = "row_number() OVER (PARTITION BY month ORDER BY net_loss DESC, customer_id)"
    return cast_decimals_to_double(
        roll_up(
            filtered_facts, "customer_id", *named_columns(month=truncate_to_month())
        )
        .select("*", *named_columns(already_flagged=already_flagged))
        .filter("net_loss > 0")
        .select("*", *named_columns(loss_rank=rank))
        .filter(f"loss_rank <= {top_n}")
        .select(
            "month",
            "loss_rank",
            "customer_id",
            "net_loss",
            "wagered",
            "already_flagged",
        )
    )


def loss_concentration(facts: DataFrame, num_bands: int = 100) -> DataFrame:
    """Compute the cumulative loss share across equal-sized customer bands, largest losses first."""
    losing_customers = (
        _lifetime_losses(facts).filter("net_loss > 0").selectExpr("*", "1L AS people")
    )
    ranked = with_running_totals(
        losing_customers, [], [F.desc("net_loss"), "customer_id"], ["people"]
    )
    band = f"int(1 + {num_bands} * (running_people - 1) div total_people)"
    per_band = ranked.groupBy(*named_columns(band=band)).agg(
        *named_columns(
            customers="count(*)",
            flagged="count_if(flagged)",
            net_loss="sum(net_loss)",
            least_loss="min(net_loss)",
        )
    )
    # Unpartitioned windows are safe here: there is only one row per band.
    share = "double(sum(net_loss) OVER (ORDER BY band)) / double(sum(net_loss) OVER ())"
    return cast_decimals_to_double(
        per_band.select("*", *named_columns(cumulative_share=share))
    )


def activity_around_first_flag(facts: DataFrame, window_days: int = 30) -> DataFrame:
    """Aggregate activity in the ``window_days`` before and after each customer's first flag day."""
    filtered_facts = facts.filter(f"(transacted OR flagged) AND {HAS_CUSTOMER_AND_DAY}")
    first_flag_day = "min(if(flagged, day, NULL)) OVER (PARTITION BY customer_id)"
    periods = {"before": f"-{window_days} AND -1", "after": f"1 AND {window_days}"}
    metrics = {
        f"{measure}_{period}": total(
            measure, where=f"datediff(day, flag_day) BETWEEN {bounds}"
        )
        for measure in ("bets", "wagered", "net_loss", "deposited")
        for period, bounds in periods.items()
    }
    return cast_decimals_to_double(
        roll_up(filtered_facts, "customer_id", "day")
        .select("*", *named_columns(flag_day=first_flag_day))
        .filter("flag_day IS NOT NULL")
        .groupBy("customer_id", "flag_day")
        .agg(*named_columns(**metrics))
    )


def time_to_first_flag(facts: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier probability of remaining unflagged, by days since registration.

    Customers who were never flagged are censored on the last day of the data. Customers flagged
    before they registered are excluded.
    """
    customers = (
        facts.filter(HAS_CUSTOMER_AND_DAY)
        .groupBy("customer_id")
        .agg(
            *named_columns(
                start="min(if(registered, day, NULL))",
                first_flag="min(if(flagged, day, NULL))",
                last_seen="max(day)",
            )
        )
    )
    # Aggregate to one row per calendar day or duration so the unpartitioned windows stay small.
    outcomes = customers.groupBy(
        *named_columns(
            flagged_after="datediff(first_flag, start)",
            unflagged_since="if(first_flag IS NULL, start, NULL)",
        )
    ).agg(*named_columns(people="count(*)", last_seen="max(last_seen)"))
    duration = (
        "coalesce(flagged_after, datediff(max(last_seen) OVER (), unflagged_since))"
    )
    at_risk = "sum(flagged + censored) OVER (ORDER BY duration_days DESC)"
    survival = F.product(F.expr("1 - flagged / at_risk")).over(
        Window.orderBy("duration_days")
    )
    return (
        outcomes.select("*", *named_columns(duration_days=duration))
        .filter("duration_days >= 0")
        .groupBy("duration_days")
        .agg(
            *named_columns(
                flagged=total("people", where="flagged_after IS NOT NULL"),
                censored=total("people", where="flagged_after IS NULL"),
            )
        )
        .select("duration_days", *named_columns(at_risk=at_risk), "flagged", "censored")
        .withColumn("survival", survival)
    )


def deposit_limit_impact(
    facts: DataFrame, limits: Sequence[int] = (100, 250, 500, 1000, 2500)
) -> DataFrame:
    """Report how many customers exceeded each monthly deposit limit, how often and by how much.

    ``flagged_reach`` and ``unflagged_reach`` are the shares of flagged and unflagged depositors who
    exceeded the candidate limit at least once. A good limit has a large gap between the two.
    """
    filtered_facts = facts.filter(
        "(deposited != 0 OR flagged) AND customer_id IS NOT NULL"
    )
    exceeds_limit = "month IS NOT NULL AND deposited > monthly_limit"
    depositors = (
        roll_up(
            filtered_facts, "customer_id", *named_columns(month=truncate_to_month())
        )
        .withColumn("monthly_limit", F.explode(F.lit(list(limits))))
        .groupBy("customer_id", "monthly_limit")
        .agg(
            *named_columns(
                deposits="any(month IS NOT NULL AND deposited > 0)",
                flagged="any(flagged)",
                months_over=f"count_if({exceeds_limit})",
                excess=total("deposited - monthly_limit", where=exceeds_limit),
            )
        )
        .filter("deposits")
    )
    metrics = named_columns(
        customers_over="count_if(months_over > 0)",
        months_over="sum(months_over)",
        excess_deposits="sum(excess)",
        flagged_reach="avg(int(months_over > 0)) FILTER (WHERE flagged)",
        unflagged_reach="avg(int(months_over > 0)) FILTER (WHERE NOT flagged)",
    )
    return cast_decimals_to_double(depositors.groupBy("monthly_limit").agg(*metrics))
