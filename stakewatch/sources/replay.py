"""Split archived data into batches to replay it through a job."""

from itertools import pairwise

from pyspark.sql import DataFrame

from stakewatch.functions.hashing import hash_bucket


def split_by_time(
    df: DataFrame, time_col: str, num_batches: int = 2
) -> list[DataFrame]:
    """Split ``df`` into equal intervals of ``time_col``. Null timestamps go in the first batch."""
    min_ts, max_ts = df.selectExpr(f"min({time_col})", f"max({time_col})").first()
    if min_ts is None or num_batches == 1:
        return [df]
    bounds = [
        f"TIMESTAMP_NTZ '{min_ts + (max_ts - min_ts) * n / num_batches}'"
        for n in range(1, num_batches)
    ]
    conditions = [
        f"{time_col} IS NULL OR {time_col} < {bounds[0]}",
        *(
            f"{time_col} >= {start} AND {time_col} < {end}"
            for start, end in pairwise(bounds)
        ),
        f"{time_col} >= {bounds[-1]}",
    ]
    return [df.filter(condition) for condition in conditions]


def split_by_key(df: DataFrame, key: str, num_batches: int = 2) -> list[DataFrame]:
    """Split ``df`` into unordered batches by hash of ``key``, so equal keys share a batch."""
    return [
        df.filter(f"{hash_bucket(key, num_batches, seed=0)} = {bucket}")
        for bucket in range(num_batches)
    ]
