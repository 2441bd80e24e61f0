"""Exact arithmetic on monetary amounts.

Amounts are summed as decimals, so results do not depend on row order or partitioning.
They are cast to double only for output.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import DecimalType

MONEY_TOTAL = "DECIMAL(38,2)"


def total(amount: str, where: str | None = None) -> str:
    """Return SQL that sums ``amount`` over the rows matching ``where``, defaulting to 0."""
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return f"coalesce(sum({amount}){filter_clause}, 0)"


def count_ratio(numerator: str, denominator: str) -> str:
    """Return SQL for the ratio of two integers, rounded half away from zero to two decimals.

    The result is a double, or null if the denominator is zero. The quotient is truncated after the
    third decimal, which alone determines the rounding, so 23/40 gives 0.58 even though the nearest
    double is below 0.575.
    """
    return f"round(({numerator}) * 1000L div nullif({denominator}, 0), -1) / 1000"


def money_ratio(amount: str, divisor: str) -> str:
    """Like :func:`count_ratio`, but uses decimals because the quotient may overflow 64 bits."""
    truncated_amount = f"({amount}) - try_mod({amount}, ({divisor}) * 0.001)"
    return f"round(try_divide({truncated_amount}, {divisor}), 2)"


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double."""
    return df.selectExpr(
        *(
            (
                f"CAST(`{field.name}` AS DOUBLE) AS `{field.name}`"
                if isinstance(field.dataType, DecimalType)
                else f"`{field.name}`"
            )
            for field in df.schema
        )
    )
