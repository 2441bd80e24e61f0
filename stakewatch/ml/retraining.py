"""Retraining on the latest features, with promotion only if the candidate performs better."""

from typing import NamedTuple

from stakewatch.jobs.feature_store import FeatureTable
from stakewatch.ml.boosting import Trainer
from stakewatch.ml.registry import ModelRegistry
from stakewatch.ml.search import judge_models
from stakewatch.ml.splits import IS_TEST, IS_TRAIN, with_split
from stakewatch.ml.trees import Settings
from stakewatch.sources.records import from_records

DECISIONS = "model_decisions"
_DECISION_SCHEMA = (
    "incumbent INT, candidate INT, incumbent_precision DOUBLE, candidate_precision DOUBLE, "
    "promoted BOOLEAN"
)
# Round average precision before comparing, to ignore floating-point noise from summation order.
_METRIC_DECIMALS = 9


class PromotionDecision(NamedTuple):
    """Two model versions, their holdout average precisions, and the promotion outcome."""

    incumbent: int
    candidate: int
    incumbent_precision: float
    candidate_precision: float
    promoted: bool


def retrain(
    features: FeatureTable, settings: Settings = Settings()
) -> PromotionDecision:
    """Train and register a candidate, promoting it if it strictly outperforms the production model.

    Both are evaluated on the current features of the holdout set. Splits depend only on customer
    ID, so neither model was trained on those customers. The decision is recorded in
    ``model_decisions``.
    """
    warehouse = features.warehouse
    registry = ModelRegistry(warehouse)
    customers = with_split(features.training_set())
    incumbent = registry.production_version()
    model = Trainer(customers.filter(IS_TRAIN), lookups=[features.source_of()]).fit(
        settings
    )
    incumbent_ap, candidate_ap = judge_models(
        {0: registry.load(), 1: model}, customers.filter(IS_TEST)
    ).values()
    promoted = round(candidate_ap, _METRIC_DECIMALS) > round(
        incumbent_ap, _METRIC_DECIMALS
    )
    candidate = registry.register(model, avg_precision=candidate_ap, promote=promoted)
    decision = PromotionDecision(
        incumbent, candidate, incumbent_ap, candidate_ap, promoted
    )
    decision_df = from_records(warehouse.spark, [decision._asdict()], _DECISION_SCHEMA)
    warehouse.append(DECISIONS, decision_df)
    return decision
