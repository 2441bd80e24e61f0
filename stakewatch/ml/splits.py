"""Deterministic, unstratified customer splits, based only on a hash of the customer ID."""

from pyspark.sql import DataFrame

from stakewatch.functions.hashing import hash_bucket

SEED = 55
TEST_FRACTION = 0.33

IS_TRAIN = "split = 'train'"
IS_TEST = "split = 'test'"

# One sixth of the training customers form the validation set for early stopping.
IS_VALIDATION = f"{hash_bucket('customer_id', 6, SEED + 1)} = 0"

_SPLIT_BUCKETS = 1_000_000


def with_split(
    customers: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``split``: 'test' for about ``test_fraction`` of the customers, otherwise 'train'."""
    is_test = f"{hash_bucket('customer_id', _SPLIT_BUCKETS, seed)} < {round(test_fraction * _SPLIT_BUCKETS)}"
    return customers.selectExpr("*", f"if({is_test}, 'test', 'train') AS split")


def with_fold(customers: DataFrame, num_folds: int, seed: int = SEED) -> DataFrame:
    """Add ``fold``, from 0 to ``num_folds - 1``."""
    return customers.selectExpr(
        "*", f"{hash_bucket('customer_id', num_folds, seed)} AS fold"
    )
