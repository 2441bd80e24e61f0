"""Feature standardisation for scale-sensitive algorithms."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stakewatch.operators.lineage import checkpoint
from stakewatch.schemas import MODEL_FEATURES


def standardise_features(
    df: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Replace ``features`` with ``vector``, an array of their z-scores over all rows.

    The population standard deviation is used. A constant feature becomes 0.
    """
    checkpointed = checkpoint(df)
    moments = checkpointed.selectExpr(
        *(
            f"if(min({f}) < max({f}), array(avg({f}), stddev_pop({f})), NULL)"
            for f in features
        )
    ).first()
    z_scores = [
        f"({feature} - {mean_std[0]!r}D) / {mean_std[1]!r}D" if mean_std else "0D"
        for feature, mean_std in zip(features, moments)
    ]
    return checkpointed.selectExpr("*", f"array({', '.join(z_scores)}) AS vector").drop(
        *features
    )
