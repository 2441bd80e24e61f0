"""Customer registration details and high-risk labels."""

from pyspark.sql import DataFrame

from stakewatch.functions.columns import named_columns
from stakewatch.functions.dates import try_parse_date
from stakewatch.functions.events import IS_FLAG, IS_REGISTRATION
from stakewatch.operators.joins import lookup_join

DEMOGRAPHICS = ("gender", "age_band")
UNKNOWN = "unknown"


def _min_struct(*columns: str) -> str:
    """Return a SQL aggregate for the minimum struct of ``columns``, with nulls sorted last."""
    return f"min(struct({', '.join(f'{name} IS NULL, {name}' for name in columns)}))"


def first_registrations(events: DataFrame) -> DataFrame:
    """Return each customer's first registration by date string, gender and age band, nulls last."""
    detail_cols = ("date", *DEMOGRAPHICS)
    return (
        events.filter(f"{IS_REGISTRATION} AND customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(*named_columns(earliest=_min_struct(*detail_cols)))
        .selectExpr("customer_id", *(f"earliest.{name}" for name in detail_cols))
    )


def duplicate_registrations(events: DataFrame) -> DataFrame:
    """Return the registrations dropped by :func:`first_registrations`, counted in ``copies``.

    Exact duplicates are aggregated first, so the window processes each distinct registration once.
    """
    detail_cols = ("date", *DEMOGRAPHICS)
    order_by = ", ".join(f"{name} NULLS LAST" for name in detail_cols)
    is_first = f"row_number() OVER (PARTITION BY customer_id ORDER BY {order_by}) = 1"
    duplicate_count = f"sent - int(customer_id IS NOT NULL AND {is_first})"
    return (
        events.filter(IS_REGISTRATION)
        .groupBy("customer_id", *detail_cols)
        .agg(*named_columns(sent="count(*)"))
        .select("customer_id", *detail_cols, *named_columns(copies=duplicate_count))
        .filter("copies > 0")
    )


def registration_history(events: DataFrame) -> DataFrame:
    """Build a gapless SCD Type 2 history of gender and age band; ``valid_to`` is exclusive.

    Registrations are first deduplicated to one per day, which bounds each customer's window size.
    """
    window_spec = "(PARTITION BY customer_id ORDER BY day)"
    return (
        events.filter(IS_REGISTRATION)
        .groupBy("customer_id", *named_columns(day=try_parse_date()))
        .agg(*named_columns(details=_min_struct(*DEMOGRAPHICS)))
        .dropna()
        .select(
            "*",
            *named_columns(unchanged=f"details <=> lag(details) OVER {window_spec}"),
        )
        .filter("NOT unchanged")
        .selectExpr(
            "customer_id",
            f"row_number() OVER {window_spec} AS version",
            *(f"details.{name}" for name in DEMOGRAPHICS),
            "day AS valid_from",
            f"lead(day) OVER {window_spec} AS valid_to",
        )
    )


def labelled_customers(events: DataFrame) -> DataFrame:
    """Return one row per registered customer, with ``is_high_risk`` set to 1 if ever flagged."""
    return (
        events.filter(f"({IS_REGISTRATION} OR {IS_FLAG}) AND customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            *named_columns(
                registered=f"any({IS_REGISTRATION})",
                is_high_risk=f"int(any({IS_FLAG}))",
            )
        )
        .filter("registered")
        .drop("registered")
    )


def flagged_customers(events: DataFrame) -> DataFrame:
    """Return one row per flagged customer, registered or not, with ``is_high_risk`` set to 1."""
    flagged = events.filter(IS_FLAG).select("customer_id").distinct()
    return flagged.selectExpr("*", "1 AS is_high_risk")


def with_label(df: DataFrame, events: DataFrame) -> DataFrame:
    """Add ``is_high_risk``: 1 if ``events`` contains a flag for the row's customer, else 0."""
    return lookup_join(df, flagged_customers(events), ["customer_id"]).fillna(
        0, ["is_high_risk"]
    )
