"""Model feature profiling: summary statistics by label, correlations and drift."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from stakewatch.functions.columns import named_columns
from stakewatch.operators.cumulative import weighted_median, with_running_totals
from stakewatch.schemas import LABEL, MODEL_FEATURES
from stakewatch.sources.records import from_records


def feature_contrast(
    labelled: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Compute each feature's mean, standard deviation, range and exact median by label."""
    group_keys = ("feature", LABEL)
    value_counts = (
        labelled.unpivot(LABEL, list(features), "feature", "value")
        .groupBy(*group_keys, "value")
        .agg(*named_columns(people="count(*)", mass="value * count(*)"))
    )
    sum_of_squares = "sum(people * pow(value - total_mass / total_people, 2))"
    metrics = named_columns(
        customers="sum(people)",
        mean_value="sum(mass) / sum(people)",
        stddev_value=f"sqrt(try_divide(if(count(*) = 1, 0, {sum_of_squares}), sum(people) - 1))",
        min_value="min(value)",
        median_value=weighted_median("value", "people"),
        max_value="max(value)",
    )
    cumulative = with_running_totals(
        value_counts, group_keys, ["value"], ["people", "mass"]
    )
    return cumulative.groupBy(*group_keys).agg(*metrics)


def feature_correlations(
    labelled: DataFrame, columns: Sequence[str] = (*MODEL_FEATURES, LABEL)
) -> DataFrame:
    """Compute pairwise Pearson correlations in one pass; null if either column is constant."""
    pairs = list(combinations(sorted(columns), 2))
    stddevs = {
        f"sd_{c}": f"if(min({c}) < max({c}), stddev_pop({c}), NULL)" for c in columns
    }
    covariances = {f"cov_{i}": f"covar_pop({a}, {b})" for i, (a, b) in enumerate(pairs)}
    stack_rows = (
        f"'{a}', '{b}', try_divide(cov_{i}, sd_{a} * sd_{b})"
        for i, (a, b) in enumerate(pairs)
    )
    return labelled.agg(*named_columns(**stddevs, **covariances)).selectExpr(
        f"stack({len(pairs)}, {', '.join(stack_rows)}) AS (column_a, column_b, correlation)"
    )


def feature_drift(
    baseline: DataFrame, current: DataFrame, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    """Compute each feature's baseline and current means and exact Kolmogorov-Smirnov distance."""
    value_counts = (
        baseline.selectExpr(*features, "true AS is_baseline")
        .unionByName(current.selectExpr(*features, "false AS is_baseline"))
        .unpivot("is_baseline", list(features), "feature", "value")
        .groupBy("feature", "value")
        .agg(
            *named_columns(old="count_if(is_baseline)", new="count_if(NOT is_baseline)")
        )
    )
    cdf_diff = "try_divide(running_old, total_old) - try_divide(running_new, total_new)"
    metrics = named_columns(
        baseline_rows="sum(old)",
        current_rows="sum(new)",
        baseline_mean="try_divide(sum(value * old), sum(old))",
        current_mean="try_divide(sum(value * new), sum(new))",
        ks_distance=f"max(abs({cdf_diff}))",
    )
    cumulative = with_running_totals(
        value_counts, ["feature"], ["value"], ["old", "new"]
    )
    feature_records = [{"feature": name} for name in features]
    return (
        from_records(baseline.sparkSession, feature_records, "feature STRING")
        .join(cumulative.groupBy("feature").agg(*metrics), "feature", "left")
        .fillna(0, ["baseline_rows", "current_rows"])
    )
