"""Tests for the logistic baseline, segments, lookalikes and explanations against NumPy."""

import numpy as np
import pandas as pd
import pytest

from stakewatch.ml import baseline, similarity
from stakewatch.schemas import LABEL
from tests.judging import FEATURES, z_scores


@pytest.fixture(params=["sample_dir", "hostile_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def planted(spark):
    """Synthetic customers flagged if and only if deposit_freq > 0.8; win_rate is constant."""
    random_features = (
        f"pmod(hash(id, '{name}'), 100) / 100D AS {name}" for name in FEATURES[:-1]
    )
    customers = spark.range(1500).selectExpr(
        "string(id) AS customer_id", *random_features
    )
    return customers.selectExpr(
        "*", "0.1D AS win_rate", f"int(deposit_freq > 0.8) AS {LABEL}"
    )


def newton_odds_ratios(customers: pd.DataFrame) -> dict[str, float]:
    x = np.column_stack([np.ones(len(customers)), z_scores(customers)])
    y = customers[LABEL].to_numpy()
    weights = np.zeros(x.shape[1])
    ridge = np.diag([0] + [0.01] * len(FEATURES))
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        hessian = (x.T * (p * (1 - p))) @ x / len(y) + ridge
        weights -= np.linalg.solve(hessian, x.T @ (p - y) / len(y) + ridge @ weights)
    return dict(zip(["intercept", *FEATURES], np.exp(weights)))


def test_constant_feature_has_odds_ratio_one(planted):
    ratios = dict(baseline.logistic_odds_ratios(planted).collect())
    assert ratios["win_rate"] == 1
    expected = newton_odds_ratios(planted.toPandas().assign(win_rate=0))
    assert ratios == pytest.approx(expected, rel=1e-6)


def test_single_class_returns_null_odds_ratios(planted):
    ratios = dict(
        baseline.logistic_odds_ratios(planted.where(f"{LABEL} = 0")).collect()
    )
    assert ratios == dict.fromkeys(["intercept", *FEATURES])


def test_fit_raises_when_not_converged(planted, monkeypatch):
    fit_functions = {
        baseline: baseline.logistic_odds_ratios,
        similarity: similarity.behaviour_segments,
    }
    for module, fit in fit_functions.items():
        monkeypatch.setattr(module, "_MOST_STEPS", 2)
        with pytest.raises(RuntimeError, match="not settled"):
            fit(planted)


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_few_distinct_feature_vectors_get_one_segment_each(spark, kinds):
    features = (f"double(if(id < {kinds}, id, 0)) AS {name}" for name in FEATURES)
    customers = spark.range(300).selectExpr(
        "string(id) AS customer_id", *features, f"0 AS {LABEL}"
    )
    assignments = similarity.behaviour_segments(customers).toPandas()
    assert assignments.segment.nunique() == kinds
    assert assignments.distance.max() == pytest.approx(0)
