"""Date partitioning, partition pruning and batch key lookups that avoid a full table shuffle."""

from collections.abc import Callable, Iterable, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakewatch.functions.columns import named_columns
from stakewatch.functions.dates import try_parse_date
from stakewatch.operators.joins import BROADCAST_BYTES, key_bytes, rows_in, rows_not_in

# Date partition columns, stored as integers such as 202304 and 20230415. Undated rows get 0.
BY_MONTH = "event_month"
BY_DAY = "event_day"
# Maximum number of keys to push down into a scan filter.
SCAN_FILTER_KEYS = 5_000
_PERIOD_NUMBERS = {
    BY_MONTH: "year(_day) * 100 + month(_day)",
    BY_DAY: "year(_day) * 10000 + month(_day) * 100 + dayofmonth(_day)",
}


def with_period(df: DataFrame, period: str, date_expr: str | None = None) -> DataFrame:
    """Add the ``period`` partition column from ``date_expr`` (default: the parsed ``date``)."""
    with_day = df.selectExpr(
        "*", f"CAST({date_expr or try_parse_date()} AS DATE) AS _day"
    )
    period_expr = f"coalesce({_PERIOD_NUMBERS[period]}, 0) AS {period}"
    return with_day.selectExpr("* EXCEPT (_day)", period_expr)


def get_period_column(table: DataFrame) -> str:
    """Return the name of a stored table's date partition column."""
    for period in _PERIOD_NUMBERS:
        if period in table.columns:
            return period
    raise ValueError(
        f"The table is partitioned by none of: {', '.join(_PERIOD_NUMBERS)}."
    )


def collect_partition_values(df: DataFrame, partition_col: str) -> set[int]:
    """Collect the distinct partition values. The date range or shard count bounds their number."""
    return {value for (value,) in df.select(partition_col).distinct().collect()}


def _in_predicate(partition_col: str, values: Iterable[int]) -> str:
    in_list = ", ".join(map(str, sorted(values)))
    return f"{partition_col} IN ({in_list})" if in_list else "false"


def filter_partitions(
    df: DataFrame, partition_col: str, values: Iterable[int]
) -> DataFrame:
    """Filter to the given partitions. On a stored table, all other partitions are pruned."""
    return df.filter(_in_predicate(partition_col, values))


class KeyFilter:
    """Filter a large table by the keys of a much smaller batch, using null-safe equality.

    Both sides need a partition column derived from the key. A batch is usually concentrated in the
    latest partitions, with a few late-arriving keys in the others, so key size is measured per
    partition. Keys are broadcast for the partitions with the least key data, up to
    ``max_broadcast_bytes`` in total. Only the table's remaining partitions are shuffled.
    """

    def __init__(
        self,
        batch: DataFrame,
        keys: Sequence[str],
        partition_col: str,
        max_broadcast_bytes: int = BROADCAST_BYTES,
    ):
        self._batch = batch
        self._keys = keys
        self._partition = partition_col
        metrics = named_columns(size=key_bytes(batch, keys), keys="count(*)")
        stats = sorted(
            batch.groupBy(partition_col).agg(*metrics).collect(), key=lambda r: r.size
        )
        self.partitions = {row[partition_col] for row in stats}

        def take_smallest_partitions(metric: str, limit: int) -> set[int]:
            running_totals = accumulate(row[metric] for row in stats)
            return {
                row[partition_col]
                for row, total in zip(stats, running_totals)
                if total <= limit
            }

        self._heavy = self.partitions - take_smallest_partitions(
            "size", max_broadcast_bytes
        )
        self._sparse = take_smallest_partitions("keys", SCAN_FILTER_KEYS) - self._heavy

    def narrowed(self, table: DataFrame) -> DataFrame:
        """Drop rows of ``table`` that cannot match, using Parquet predicate pushdown.

        In partitions where the batch has few keys, the scan is filtered to their values of the
        first key column. If the table is clustered by that column, non-matching files are skipped.
        """
        is_sparse = _in_predicate(self._partition, self._sparse)
        first_key = F.col(self._keys[0])
        values = [
            row[0]
            for row in self._batch.filter(is_sparse)
            .select(first_key)
            .distinct()
            .collect()
        ]
        predicate = (
            first_key.isin(values) | first_key.isNull()
            if None in values
            else first_key.isin(values)
        )
        return (
            table.filter(is_sparse)
            .filter(predicate)
            .unionByName(table.filter(f"NOT {is_sparse}"))
        )

    def inside(self, table: DataFrame) -> DataFrame:
        """Return the rows of ``table`` whose key is in the batch (semi join)."""
        pruned = filter_partitions(table, self._partition, self.partitions)
        return self._joined(pruned, rows_in)

    def outside(self, table: DataFrame) -> DataFrame:
        """Return the rows of ``table`` whose key is not in the batch (anti join)."""
        return self._joined(table, rows_not_in)

    def _joined(self, table: DataFrame, join_fn: Callable) -> DataFrame:
        is_heavy = _in_predicate(self._partition, self._heavy)
        is_light = f"NOT {is_heavy}"
        broadcast_keys, shuffle_keys = (
            self._batch.filter(cond).selectExpr(*self._keys)
            for cond in (is_light, is_heavy)
        )
        broadcast_result = join_fn(
            table.filter(is_light), F.broadcast(broadcast_keys), self._keys
        )
        if not self._heavy:
            return broadcast_result
        return broadcast_result.unionByName(
            join_fn(table.filter(is_heavy), shuffle_keys.distinct(), self._keys)
        )


def build_key_filter(events: DataFrame, keys: Sequence[str], period: str) -> KeyFilter:
    """Build a filter on the distinct ``keys`` of ``events`` for tables partitioned by ``period``.

    ``keys`` must include ``date``.
    """
    return KeyFilter(
        with_period(events.selectExpr(*keys).distinct(), period), keys, period
    )
