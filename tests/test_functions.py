"""Tests for the shared column expressions. The malformed inputs are synthetic."""

import math
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest

from stakewatch.functions.dates import try_parse_date
from stakewatch.functions.money import count_ratio, money_ratio
from stakewatch.sources.records import from_records
from tests.inventing import LARGEST_AMOUNT


def evaluate(spark, expression: str, texts) -> dict:
    df = from_records(spark, [{"text": text} for text in texts], "text STRING")
    return dict(df.selectExpr("text", expression).collect())


def divide_half_up(a, b) -> Fraction | None:
    if b == 0:
        return None
    quotient = Fraction(a) / Fraction(b)
    hundredths = math.floor(abs(quotient) * 100 + Fraction(1, 2))
    return Fraction(hundredths if quotient >= 0 else -hundredths, 100)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_try_parse_date(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    valid_dates = [
        "2022-03-04",
        "2022-3-4",
        " 2022-03-04\t",
        "2022-03-04T23:00Z",
        "2022-3-4 a\nb",
    ]
    invalid_dates = [
        *(
            None,
            "",
            " ",
            "unknown",
            "04/03/2022",
            "2022-02-29",
            "2022-13-01",
            "2022-003-04",
        ),
        *(
            "0000-01-01",
            "+2022-03-04",
            "+2022-3-04",
            "-2022-3-04",
            "02022-3-04",
            "12022-3-04",
        ),
        *(
            "22-03-04",
            "20220304",
            "2022-03 10",
            "2022T",
            "2022-",
            "2022-03-",
            "2022-03-04t1",
        ),
        *("2022-03-04x", "2022- 3-04", "٢٠٢٢-03-04"),
    ]
    expected = {
        **dict.fromkeys(valid_dates, date(2022, 3, 4)),
        **dict.fromkeys(invalid_dates),
        "2022-3": date(2022, 3, 1),
        "2022 ": date(2022, 1, 1),
        "2024-02-29": date(2024, 2, 29),
        "0999-01-01": date(999, 1, 1),
    }
    assert evaluate(spark, try_parse_date("text"), expected) == expected


def test_count_ratio_is_exact(spark):
    pairs = spark.range(121 * 121).selectExpr(
        "id % 121 - 60 AS a", "id div 121 - 60 AS b"
    )
    for a, b, ratio in pairs.selectExpr("*", count_ratio("a", "b")).collect():
        assert ratio == (float(divide_half_up(a, b)) if b else None)


def test_money_ratio_is_exact_near_rounding_ties_and_at_extreme_values(spark):
    amounts = [
        "0",
        "0.01",
        "-0.01",
        "0.23",
        "0.40",
        "-23",
        "40",
        "1.15",
        "2",
        "3",
        "200",
    ]
    amounts += [
        "574999999999999.99",
        "575000000000000",
        "1000000000000000",
        LARGEST_AMOUNT,
    ]
    amounts += ["5749999999.99", "5750000000", "10000000000", "9999999999.99", "1e24"]
    records = [{"a": Decimal(a), "b": Decimal(b)} for a in amounts for b in amounts]
    pairs = from_records(spark, records, "a DECIMAL(38,2), b DECIMAL(38,2)")
    for a, b, ratio in pairs.selectExpr("*", money_ratio("a", "b")).collect():
        assert ratio == divide_half_up(a, b), (a, b)
