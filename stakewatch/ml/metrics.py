"""Exact binary classification metrics for risk scores.

Each metric takes rows with a ``score`` and a 0/1 label, and is computed per ``group_by`` group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakewatch.functions.columns import named_columns
from stakewatch.operators.cumulative import with_running_totals
from stakewatch.schemas import LABEL

# Scores above this threshold are classified as positive.
THRESHOLD = 0.5


def _cumulative_counts_by_score(
    scored: DataFrame, group_by: Sequence[str], score: str
) -> DataFrame:
    """Return one row per distinct score, with its counts and cumulative counts at or above it."""
    score_counts = scored.groupBy(*group_by, *named_columns(threshold=score)).agg(
        *named_columns(hits=f"count_if({LABEL} = 1)", cases="count(*)")
    )
    return with_running_totals(
        score_counts, group_by, [F.desc("threshold")], ["hits", "cases"]
    )


def precision_recall_curve(
    scored: DataFrame, group_by: Sequence[str] = (), score: str = "score"
) -> DataFrame:
    """Compute precision and recall using each distinct score as an inclusive threshold."""
    metrics = named_columns(
        true_positives="running_hits",
        false_positives="running_cases - running_hits",
        precision="running_hits / running_cases",
        recall="try_divide(running_hits, total_hits)",
    )
    return _cumulative_counts_by_score(scored, group_by, score).select(
        *group_by, "threshold", *metrics
    )


def average_precision(
    scored: DataFrame, group_by: Sequence[str] = (), score: str = "score"
) -> DataFrame:
    """Sum precision times the recall increase over distinct scores; 0 if there are no positives.

    Tied scores share one threshold and there is no interpolation, unlike MLlib's ``areaUnderPR``.
    """
    weighted_sum = "sum(hits * (running_hits / running_cases))"
    metrics = named_columns(
        scored="sum(cases)",
        positives="sum(hits)",
        avg_precision=f"coalesce(try_divide({weighted_sum}, sum(hits)), 0)",
    )
    return (
        _cumulative_counts_by_score(scored, group_by, score)
        .groupBy(*group_by)
        .agg(*metrics)
    )


def intervention_thresholds(
    scored: DataFrame,
    group_by: Sequence[str] = (),
    target_recall_pcts: Sequence[int] = (50, 80, 95),
) -> DataFrame:
    """Find the highest threshold meeting each recall target, and the number of contacts needed."""
    targets = f"explode(array({', '.join(map(str, target_recall_pcts))})) AS target_recall_pct"
    return (
        _cumulative_counts_by_score(scored, group_by, "score")
        .filter("hits > 0")
        .selectExpr("*", targets)
        .filter("100 * running_hits >= target_recall_pct * total_hits")
        .groupBy(*group_by, "target_recall_pct")
        .agg(
            *named_columns(
                threshold="max(threshold)",
                contacts="min(running_cases)",
                precision="min(running_hits) / min(running_cases)",
                recall="min(running_hits) / min(total_hits)",
            )
        )
    )


def calibration_curve(
    scored: DataFrame, group_by: Sequence[str] = (), num_bins: int = 10
) -> DataFrame:
    """Compute the mean score, observed flag rate and Brier score in equal-width score bins."""
    score_bin = named_columns(
        band=f"int(least(floor(score * {num_bins}), {num_bins - 1}))"
    )
    return scored.groupBy(*group_by, *score_bin).agg(
        *named_columns(
            scored="count(*)",
            positives=f"sum({LABEL})",
            mean_score="avg(score)",
            flag_rate=f"avg({LABEL})",
            brier=f"avg(pow(score - {LABEL}, 2))",
        )
    )


def confusion_matrix(
    scored: DataFrame, group_by: Sequence[str] = (), threshold: float = THRESHOLD
) -> DataFrame:
    """Compute the confusion matrix counts, recall and false-positive rate."""
    predicted = f"score > {threshold}D"
    positive = f"{LABEL} = 1"
    counts = named_columns(
        true_positives=f"count_if({predicted} AND {positive})",
        false_positives=f"count_if({predicted} AND NOT {positive})",
        false_negatives=f"count_if(NOT {predicted} AND {positive})",
        true_negatives=f"count_if(NOT {predicted} AND NOT {positive})",
    )
    rates = named_columns(
        recall="try_divide(true_positives, true_positives + false_negatives)",
        false_positive_rate="try_divide(false_positives, false_positives + true_negatives)",
    )
    return scored.groupBy(*group_by).agg(*counts).select("*", *rates)
