"""Model registry that stores versions and tracks which one is in production."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame

from stakewatch.functions.columns import named_columns
from stakewatch.sources import files
from stakewatch.sources.records import from_records
from stakewatch.sources.warehouse import Warehouse

MODEL_NAME = "high_risk_classifier"
PRODUCTION = "Production"
ARCHIVED = "Archived"

PROMOTIONS = "model_promotions"
_PROMOTION_SCHEMA = (
    "name STRING, entry INT, version INT, promoted BOOLEAN, run_id STRING, file STRING, "
    "features ARRAY<STRING>, avg_precision DOUBLE"
)
