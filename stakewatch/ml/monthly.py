"""Monthly risk model that predicts a flag from lifetime features and that month's spend."""

from pyspark.sql import DataFrame

from stakewatch.functions.columns import named_columns
from stakewatch.functions.dates import truncate_to_month, try_parse_date
from stakewatch.functions.events import IS_FLAG
from stakewatch.jobs.feature_store import (
    CUSTOMER_LOOKUP,
    MONTHLY_LOOKUP,
    lookup_features,
    training_set,
)
from stakewatch.ml.boosting import Trainer
from stakewatch.ml.registry import ModelRegistry
from stakewatch.ml.trees import Settings
from stakewatch.plans.revenue import MONTH_KEY
from stakewatch.sources.warehouse import Warehouse

MODEL_NAME = "monthly_risk_classifier"
LOOKUPS = (CUSTOMER_LOOKUP, MONTHLY_LOOKUP)


def train_and_promote(
    warehouse: Warehouse, events: DataFrame, settings: Settings = Settings()
) -> int:
    """Train and promote a model on all published customer-months, labelled from ``events``."""
    flags = events.filter(IS_FLAG).select(
        "customer_id",
        *named_columns(month=truncate_to_month(try_parse_date()), flagged="1")
    )
    customer_months = warehouse.read(MONTHLY_LOOKUP.table).select(*MONTH_KEY)
    labels = customer_months.join(flags.distinct(), list(MONTH_KEY), "left").fillna(
        0, ["flagged"]
    )
    features = [name for lookup in LOOKUPS for name in lookup.features]
    training_df = training_set(warehouse, labels, LOOKUPS, exclude=MONTH_KEY)
    model = Trainer(training_df, features, "flagged", lookups=LOOKUPS).fit(settings)
    return ModelRegistry(warehouse, MODEL_NAME).register(model)


def score_requests(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Deduplicate requests and score each one by its customer and request month.

    Feature lookups are stored with the model. A key missing from one table gives null features,
    which are treated as 0. The score is null if the key is missing from both tables.
    """
    model = ModelRegistry(warehouse, MODEL_NAME).load()
    month = named_columns(month=truncate_to_month("CAST(requested_at AS DATE)"))
    keys = requests.select("request_id", "customer_id", *month).distinct()
    return model.score(lookup_features(warehouse, keys, model.lookups))
