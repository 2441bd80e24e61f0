"""Out-of-sample model evaluation: holdout, early stopping and cross-validation."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from stakewatch.jobs.feature_store import CUSTOMER_LOOKUP
from stakewatch.ml.boosting import Trainer
from stakewatch.ml.metrics import average_precision
from stakewatch.ml.registry import ModelRegistry
from stakewatch.ml.splits import IS_TEST, IS_TRAIN, with_fold, with_split
from stakewatch.ml.tracking import Trial, new_run_id, record_rounds, record_trials
from stakewatch.ml.trees import Settings
from stakewatch.operators.lineage import checkpoint
from stakewatch.schemas import LABEL, MODEL_FEATURES
from stakewatch.session import run_concurrently
from stakewatch.sources.warehouse import Warehouse


def split_and_score(
    labelled: DataFrame,
    features: Sequence[str] = MODEL_FEATURES,
    label: str = LABEL,
    settings: Settings = Settings(),
) -> DataFrame:
    """Fit a model on the training split and return every customer's label, split and score."""
    customers = checkpoint(with_split(labelled))
    model = Trainer(customers.filter(IS_TRAIN), features, label).fit(settings)
    return model.score(customers).select("customer_id", label, "split", "risk_score")


def evaluate_holdout(
    warehouse: Warehouse, labelled: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Return :func:`split_and_score` results, logging settings and holdout average precision."""
    scored = split_and_score(labelled, settings=settings)
    avg_precision = (
        average_precision(scored.filter(IS_TEST), score="risk_score")
        .first()
        .avg_precision
    )
    record_trials(
        warehouse, "holdout", new_run_id(), [Trial(1, settings, avg_precision)]
    )
    return scored


def early_stopping_curve(
    warehouse: Warehouse,
    labelled: DataFrame,
    settings: Settings = Settings(n_estimators=200),
) -> DataFrame:
    """Train until the holdout error has not improved for 50 rounds, and return one row per round.

    The rounds are logged, and the model is registered at its best round. If the training or test
    split is empty, evaluation is impossible, so no rounds are returned and no model is registered.
    """
    trainer = Trainer(
        checkpoint(with_split(labelled)), watch=IS_TEST, lookups=[CUSTOMER_LOOKUP]
    )
    run_id = new_run_id()
    if not (trainer.fitted_rows and trainer.watched_rows):
        return record_rounds(warehouse, run_id, settings, errors=[], best=0)
    model = trainer.fit(settings)
    ModelRegistry(warehouse).register(model, run_id)
    return record_rounds(warehouse, run_id, settings, model.errors, len(model.trees))


def cross_validate(
    warehouse: Warehouse,
    labelled: DataFrame,
    num_folds: int = 3,
    settings: Settings = Settings(),
) -> DataFrame:
    """Compute each customer's out-of-fold score. Each fold is logged as a trial."""
    customers = checkpoint(with_fold(labelled, num_folds))

    def score_fold(fold: int) -> DataFrame:
        model = Trainer(customers.filter(f"fold != {fold}")).fit(settings)
        return model.score(customers.filter(f"fold = {fold}"))

    fold_scores = run_concurrently(labelled.sparkSession, score_fold, range(num_folds))
    scored = reduce(DataFrame.unionByName, fold_scores).select(
        "customer_id", LABEL, "fold", "risk_score"
    )
    fold_metrics = average_precision(scored, ["fold"], "risk_score").collect()
    trials = [Trial(row.fold, settings, row.avg_precision) for row in fold_metrics]
    record_trials(warehouse, "cross_validation", new_run_id(), trials)
    return scored
