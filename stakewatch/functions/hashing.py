"""Deterministic hash bucketing."""


def hash_bucket(key: str, num_buckets: int, seed: int) -> str:
    """Return SQL that hashes ``key`` uniformly to a bucket from 0 to ``num_buckets - 1``.

    The bucket depends only on the key and seed. Unlike ``rand`` and ``randomSplit``, it is stable
    across repartitioning and task retries.
    """
    return f"CAST(pmod(xxhash64({seed}, {key}), {num_buckets}) AS INT)"
