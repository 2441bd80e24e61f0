"""Brute-force reference implementations for evaluating the models."""

import numpy as np
import pandas as pd

from stakewatch import crosscheck
from stakewatch.schemas import MODEL_FEATURES
from tests.comparing import connect

FEATURES = list(MODEL_FEATURES)


def load_expected_customers(data_dir: str) -> pd.DataFrame:
    """Compute registered customers' features and labels in DuckDB, indexed by customer ID."""
    with connect(data_dir) as connection:
        customers = connection.sql(
            crosscheck.load_sql_statement("labelled_features")
        ).df()
    return customers.set_index("customer_id").sort_index()


def z_scores(customers: pd.DataFrame) -> pd.DataFrame:
    features = customers[FEATURES]
    return ((features - features.mean()) / features.std(ddof=0)).fillna(0)


def average_precision(labels, scores) -> float:
    """Return the mean precision, using each positive example's score as an inclusive threshold."""
    labels, scores = np.asarray(labels), np.asarray(scores)
    return float(
        np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])
    )


def lift(labels, scores) -> float:
    """Return average precision divided by the random baseline (the positive rate)."""
    return average_precision(labels, scores) / np.mean(labels)
