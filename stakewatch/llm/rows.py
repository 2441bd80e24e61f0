"""Helpers for keying document rows and joining results back without column name collisions."""

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakewatch.operators.joins import lookup_join


def text_or_empty(col_name: str = "text") -> Column:
    """Return the column with nulls replaced by empty strings."""
    return F.coalesce(F.col(col_name), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text``, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def row_key() -> Column:
    """Return a compact, non-null row key built from ``doc_id`` and a hash of ``text``."""
    return F.concat_ws(
        ":", F.col("doc_id").cast("string"), F.xxhash64("text").cast("string")
    )


def unique_column_name(base_name: str, existing_names: Iterable[str]) -> str:
    """Return a temporary column name that is not a substring of any of ``existing_names``."""
    joined_names = " ".join(existing_names).lower()
    while base_name in joined_names:
        base_name += "_"
    return base_name


def left_join_results(df: DataFrame, join_key: Column, results: DataFrame) -> DataFrame:
    """Left join ``results`` onto ``df``, matching ``join_key`` to the first column of ``results``.

    Result columns replace existing columns of the same name. Skewed keys are split across tasks.
    """
    result_cols = results.columns[1:]
    key_col = unique_column_name("key", [*df.columns, *result_cols])
    keyed = df.withColumn(key_col, join_key).drop(*result_cols)
    return lookup_join(keyed, results.toDF(key_col, *result_cols), [key_col]).drop(
        key_col
    )
