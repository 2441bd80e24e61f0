"""Equi-joins that handle key skew on the left side.

Adaptive query execution (AQE) splits a skewed join partition only when both sides come directly
from a shuffle. A right side that was just grouped by the join key is not reshuffled, so a plain
join leaves the hot key in one task. These joins use null-safe equality, which hashes derived keys
and so forces a shuffle on both sides, allowing AQE to split hot keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum size of the key data broadcast per join.
BROADCAST_BYTES = 32 * 2**20
_BYTES_PER_FIELD = 8
# Maximum number of 64-bit digests broadcast per join in place of wider keys.
MAX_BROADCAST_DIGESTS = 2**21
# Target rows per salt bucket, followed by caps on the number of salted keys and salts per key.
ROWS_PER_SALT = 10_000
_MAX_SALTED_KEYS = 1_000
_MAX_SALTS = 1_000


def key_bytes(rows: DataFrame, keys: Sequence[str]) -> str:
    """Build a SQL aggregate for the byte size of ``keys``, to compare with ``BROADCAST_BYTES``."""
    string_keys = [
        name for name, dtype in rows.dtypes if name in keys and dtype == "string"
    ]
    length_terms = "".join(
        f" + coalesce(octet_length({name}), 0)" for name in string_keys
    )
    return f"coalesce(sum({_BYTES_PER_FIELD * len(keys)}L{length_terms}), 0)"


def _join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = " AND ".join(
        f"`{key}` <=> `{right_key}`" for key, right_key in right_keys.items()
    )
    joined = left.join(right.withColumnsRenamed(right_keys), F.expr(condition), how)
    return joined.drop(*right_keys.values())


def lookup_join(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join ``rows`` with ``table`` on ``keys``. Unmatched and null keys get nulls."""
    return _join(rows, table.dropna(subset=list(keys)), keys, "left")


def salted_lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run a salted :func:`lookup_join`, for narrow rows that compress too well for skew detection.

    Keys are counted first. Each hot key's rows are spread across salt buckets, and its entry in
    ``table`` is replicated to each. Null is salted like any other key, but never matches an entry.
    """
    digest = F.xxhash64(*keys).alias("_digest")
    num_salts = F.least(F.ceil(F.count("*") / rows_per_salt), F.lit(_MAX_SALTS)).cast(
        "int"
    )
    salt_counts = (
        rows.groupBy(digest).agg(num_salts.alias("_salts")).filter("_salts > 1")
    )
    hot_keys = F.broadcast(
        salt_counts.orderBy(F.desc("_salts"), "_digest").limit(_MAX_SALTED_KEYS)
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = (
            df.select("*", digest)
            .join(hot_keys, "_digest", "left")
            .fillna({"_salts": 1})
        )
        return joined.withColumn("_salt", salt).drop("_digest", "_salts")

    # Add the partition ID so that duplicate rows in different partitions can get different salts.
    row_hash = F.hash(*rows.columns).cast("long") + F.spark_partition_id()
    salted_rows = with_salt(rows, F.pmod(row_hash, "_salts").cast("int"))
    replicated_table = with_salt(table, F.explode(F.expr("sequence(0, _salts - 1)")))
    return lookup_join(salted_rows, replicated_table, [*keys, "_salt"]).drop("_salt")


def rows_in(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is in ``other``, using a null-safe left semi join."""
    return _join(rows, other.selectExpr(*keys), keys, "left_semi")


def rows_not_in(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key is not in ``other``, using a null-safe left anti join."""
    return _join(rows, other.selectExpr(*keys), keys, "left_anti")
