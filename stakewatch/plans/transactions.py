"""Helpers for ordering each customer's transactions by day, then by transaction ID."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakewatch.functions.dates import try_parse_date
from stakewatch.operators.lineage import checkpoint

# A shared account can make millions of transactions a day, so even one customer-day can be too
# large for a single task. Order-dependent analyses use blocks of this many consecutive IDs.
BLOCK_SIZE = 4096
# Duplicate transaction IDs can still skew a block. Blocks over roughly this many rows are split.
CROWDED_ROWS = 50_000
_SAMPLES_PER_SKEWED_BLOCK = 100
_MAX_SKEWED_BLOCKS = 10_000
# The low 32 bits of a block ID are reserved for the partition ID when the block is split.
_BLOCK = f"shiftleft(date_transaction_id div {BLOCK_SIZE}, 32)"

POSITION_COLUMNS = ("customer_id", "day", "date_transaction_id")


def select_sequenced_events(events: DataFrame, *columns: str) -> DataFrame:
    """Select ``POSITION_COLUMNS`` and ``columns``, dropping rows with a null position column."""
    position_exprs = (
        "customer_id",
        f"{try_parse_date()} AS day",
        "date_transaction_id",
    )
    return events.selectExpr(*position_exprs, *columns).dropna(
        subset=list(POSITION_COLUMNS)
    )


def with_blocks(
    df: DataFrame, source: DataFrame, tiebreakers: Sequence[str]
) -> DataFrame:
    """Add a ``block`` ID that increases per customer-day by transaction ID, then ``tiebreakers``.

    ``df`` must be derived from the sequenced events in ``source``, which is sampled to detect
    skewed blocks. Those blocks are range-partitioned into splits of roughly equal size. Downstream
    results do not depend on the split boundaries.
    """
    block_hash = F.expr(f"xxhash64(customer_id, day, {_BLOCK})")
    sample = source.sample(min(1.0, _SAMPLES_PER_SKEWED_BLOCK / CROWDED_ROWS), seed=0)
    block_counts = (
        sample.groupBy(block_hash)
        .count()
        .filter(f"count > {min(_SAMPLES_PER_SKEWED_BLOCK, CROWDED_ROWS)}")
    )
    skewed_hashes = [
        row[0] for row in block_counts.orderBy(F.desc("count")).take(_MAX_SKEWED_BLOCKS)
    ]
    unskewed = df.filter(~block_hash.isin(skewed_hashes)).selectExpr(
        "*", f"{_BLOCK} AS block"
    )
    if not skewed_hashes:
        return unskewed
    repartitioned = df.filter(block_hash.isin(skewed_hashes)).repartitionByRange(
        *POSITION_COLUMNS, *tiebreakers
    )
    split_blocks = repartitioned.selectExpr(
        "*", f"{_BLOCK} + spark_partition_id() AS block"
    )
    return unskewed.union(checkpoint(split_blocks))


def distinct_transactions(events: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated sequenced events with non-null ``columns``, adding a ``block`` ID."""
    transactions = select_sequenced_events(events, *columns).dropna(
        subset=list(columns)
    )
    return with_blocks(transactions.distinct(), transactions, columns)
