"""Logistic regression on the high-risk flag: an interpretable baseline for the boosted trees."""

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from stakewatch.ml.scaling import standardise_features
from stakewatch.schemas import LABEL, MODEL_FEATURES
from stakewatch.sources.records import from_records

_MOST_STEPS = 10_000


def logistic_odds_ratios(
    labelled: DataFrame,
    features: Sequence[str] = MODEL_FEATURES,
    l2_penalty: float = 0.005,
) -> DataFrame:
    """Fit a logistic regression and return each feature's odds ratio per standard deviation.

    The fit minimises the mean logistic loss plus ``l2_penalty`` times the sum of squared weights.
    The 'intercept' row holds the odds of an average customer being flagged. All ratios are null
    unless both classes are present.
    """
    terms = ["intercept", *features]
    training_df = standardise_features(labelled, features).select(
        array_to_vector("vector").alias("features"), LABEL
    )
    ratios = [None] * len(terms)
    if training_df.selectExpr(f"min({LABEL}) < max({LABEL})").first()[0]:
        # MLlib halves the L2 term, and its own standardisation would change the penalty's scale.
        # At this tolerance it may log a failed line search once it has reached the minimum.
        model = LogisticRegression(
            labelCol=LABEL,
            regParam=2 * l2_penalty,
            standardization=False,
            tol=1e-14,
            maxIter=_MOST_STEPS,
        ).fit(training_df)
        if model.summary.totalIterations >= _MOST_STEPS:
            raise RuntimeError(
                f"The logistic fit has not settled after {_MOST_STEPS} steps."
            )
        ratios = [
            math.exp(weight)
            for weight in (model.intercept, *model.coefficients.toArray())
        ]
    records = [
        {"term": term, "odds_ratio": ratio} for term, ratio in zip(terms, ratios)
    ]
    return from_records(
        labelled.sparkSession, records, "term STRING, odds_ratio DOUBLE"
    )
