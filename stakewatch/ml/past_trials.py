"""Evaluation of past hyperparameter searches from their trials' logged holdout scores."""

from pyspark.sql import DataFrame

from stakewatch.functions.columns import named_columns
from stakewatch.ml.metrics import average_precision, confusion_matrix
from stakewatch.ml.registry import ARCHIVED, PRODUCTION
from stakewatch.operators.joins import lookup_join
from stakewatch.plans.customers import (
    DEMOGRAPHICS,
    UNKNOWN,
    first_registrations,
    flagged_customers,
    with_label,
)
from stakewatch.schemas import LABEL
from stakewatch.sources.warehouse import Warehouse

MODEL_VERSIONS_TABLE = "trial_model_versions"


def _filter_valid_scores(scores: DataFrame) -> DataFrame:
    return scores.filter("customer_id IS NOT NULL AND score BETWEEN 0 AND 1").distinct()


def label_scores(scores: DataFrame, events: DataFrame) -> DataFrame:
    """Label each valid, deduplicated score with whether its customer was ever flagged."""
    return with_label(_filter_valid_scores(scores), events)


def errors_by_demographics(scores: DataFrame, events: DataFrame) -> DataFrame:
    """Compute each trial's confusion matrix by gender and age band, to check for bias.

    Labels and demographics share one lookup, since Spark does not split hot keys across two
    consecutive joins.
    """
    profiles = first_registrations(events).join(
        flagged_customers(events), "customer_id", "full"
    )
    defaults = {LABEL: 0, **dict.fromkeys(DEMOGRAPHICS, UNKNOWN)}
    enriched_scores = lookup_join(
        _filter_valid_scores(scores), profiles, ["customer_id"]
    ).fillna(defaults)
    return confusion_matrix(enriched_scores, ["trial_id", *DEMOGRAPHICS])


def select_best_trials(trials: DataFrame, labelled: DataFrame) -> DataFrame:
    """Return each search's best successful trial as a model version, the latest in production.

    Regularisation parameters are truncated to whole numbers, matching how those models applied
    them. The window functions process only one row per trial.
    """
    precision_order = "ORDER BY round(avg_precision, 9) DESC, trial_id"
    rank = f"row_number() OVER (PARTITION BY search_id {precision_order})"
    version_window = "(ORDER BY started_at, search_id)"
    truncated_params = {
        name: f"{name} - {name} % 1" for name in ("gamma", "reg_alpha", "reg_lambda")
    }
    return (
        trials.filter("status = 'ok'")
        .join(average_precision(labelled, ["trial_id"]), "trial_id")
        .select("*", *named_columns(place=rank))
        .filter("place = 1")
        .select(
            "search_id",
            "trial_id",
            "avg_precision",
            "max_depth",
            "learning_rate",
            *named_columns(**truncated_params),
            "min_child_weight",
            "n_estimators",
            *named_columns(
                version=f"row_number() OVER {version_window}",
                stage=f"if(lead(trial_id) OVER {version_window} IS NULL, '{PRODUCTION}', '{ARCHIVED}')",
            ),
        )
    )


def promote_best_trials(
    warehouse: Warehouse, trials: DataFrame, labelled: DataFrame
) -> DataFrame:
    """Overwrite the model versions table with :func:`select_best_trials` and read it back."""
    return warehouse.replace(MODEL_VERSIONS_TABLE, select_best_trials(trials, labelled))
