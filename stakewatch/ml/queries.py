"""Entry points that run the modelling jobs on a data directory, writing to a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakewatch.jobs import feature_store
from stakewatch.jobs.queries import publish_scratch_features
from stakewatch.ml import (
    baseline,
    early_warning,
    metrics,
    monthly,
    past_trials,
    retraining,
    similarity,
    validation,
)
from stakewatch.ml.splits import IS_TEST, IS_TRAIN, with_split
from stakewatch.operators.lineage import checkpoint
from stakewatch.plans.customers import labelled_customers
from stakewatch.plans.features import labelled_features
from stakewatch.schemas import LABEL
from stakewatch.session import run_concurrently
from stakewatch.sources.datasets import (
    read_events,
    read_feed,
    read_requests,
    read_trial_scores,
    read_trials,
)
from stakewatch.sources.warehouse import Warehouse


def _load_labelled_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return labelled_features(read_events(spark, data_dir))


def _load_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = read_trial_scores(spark, data_dir)
    return past_trials.label_scores(scores, read_events(spark, data_dir))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled customers deterministically, 67% for training and 33% for testing."""
    return with_split(labelled_customers(read_events(spark, data_dir)))


def risk_classifier_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a classifier on the training set, then score both the training and holdout sets."""
    return validation.evaluate_holdout(
        Warehouse.scratch(spark), _load_labelled_customers(spark, data_dir)
    )


def risk_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's out-of-fold score using three-fold cross-validation."""
    return validation.cross_validate(
        Warehouse.scratch(spark), _load_labelled_customers(spark, data_dir)
    )


def early_stopping_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the classifier with early stopping on the holdout set and list its boosting rounds."""
    return validation.early_stopping_curve(
        Warehouse.scratch(spark), _load_labelled_customers(spark, data_dir)
    )


def multi_table_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a monthly model on two feature tables, and score each request by its lookup keys."""
    warehouse = Warehouse.scratch(spark)
    events = read_events(spark, data_dir)
    publishers = (feature_store.publish_from_events, feature_store.publish_monthly)
    run_concurrently(spark, lambda publish: publish(warehouse, events), publishers)
    monthly.train_and_promote(warehouse, events)
    return monthly.score_requests(warehouse, read_requests(spark, data_dir))


def early_warning_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict future flags from data available before the cut-off date."""
    return early_warning.compute_early_warning_scores(read_events(spark, data_dir))


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the odds ratios of the logistic regression baseline."""
    return baseline.logistic_odds_ratios(_load_labelled_customers(spark, data_dir))


def behaviour_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the customers into five behavioural segments."""
    return similarity.behaviour_segments(_load_labelled_customers(spark, data_dir))


def flagged_lookalikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five unflagged customers most similar in behaviour to each flagged customer."""
    return similarity.flagged_lookalikes(_load_labelled_customers(spark, data_dir))


def trial_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact average precision of each logged trial."""
    return metrics.average_precision(
        _load_labelled_scores(spark, data_dir), ["trial_id"]
    )


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision-recall curve of each logged trial."""
    return metrics.precision_recall_curve(
        _load_labelled_scores(spark, data_dir), ["trial_id"]
    )


def intervention_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each logged trial's threshold and contact volume at 50%, 80% and 95% recall."""
    return metrics.intervention_thresholds(
        _load_labelled_scores(spark, data_dir), ["trial_id"]
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each logged trial's scores with the observed flag rate, in ten bins."""
    return metrics.calibration_curve(
        _load_labelled_scores(spark, data_dir), ["trial_id"]
    )


def errors_by_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each logged trial's errors by gender and age band."""
    scores = read_trial_scores(spark, data_dir)
    return past_trials.errors_by_demographics(scores, read_events(spark, data_dir))


def best_trial_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store each past search's best trial as a model version, with the latest in production."""
    trials = read_trials(spark, data_dir)
    scores = _load_labelled_scores(spark, data_dir)
    return past_trials.promote_best_trials(Warehouse.scratch(spark), trials, scores)
