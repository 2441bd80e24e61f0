"""Entry points that run the table jobs on a data folder, each in its own scratch warehouse."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stakewatch.jobs import dashboard, feature_store, medallion
from stakewatch.jobs.medallion import BRONZE_TABLE, GOLD_TABLE
from stakewatch.operators.partitions import BY_MONTH, build_key_filter, with_period
from stakewatch.plans.gold import DAY_KEY
from stakewatch.sources.datasets import (
    read_events,
    read_feed,
    read_lines,
    read_requests,
)
from stakewatch.sources.replay import split_by_time
from stakewatch.sources.warehouse import Warehouse


def publish_scratch_features(
    spark: SparkSession, data_dir: str
) -> feature_store.FeatureTable:
    """Publish the feature table from the event history to a new scratch warehouse."""
    return feature_store.publish_from_events(
        Warehouse.scratch(spark), read_events(spark, data_dir)
    )


def _build_scratch_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return medallion.build_derived_table(
        Warehouse.scratch(spark), table, read_events(spark, data_dir)
    )


def _query_gold(
    spark: SparkSession, data_dir: str, query: Callable[[SparkSession, str], DataFrame]
) -> DataFrame:
    """Run ``query`` on a temporary view of gold, so only the measures it needs are computed."""
    view = f"{GOLD_TABLE}_{uuid.uuid4().hex}"
    medallion.DERIVED_TABLES[GOLD_TABLE](read_events(spark, data_dir)).createTempView(
        view
    )
    try:
        return query(spark, view)
    finally:
        spark.catalog.dropTempView(view)


def raw_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the raw lines into clean and quarantine tables, and return the quarantine table."""
    return medallion.quarantine_lines(
        Warehouse.scratch(spark), read_lines(spark, data_dir)
    )


def gold_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the gold table of daily activity per customer."""
    return _build_scratch_table(spark, data_dir, GOLD_TABLE)


def feature_table_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the feature table, writing rejected rows to a separate table."""
    table = publish_scratch_features(spark, data_dir)
    feature_store.write_rejected_rows(table, read_events(spark, data_dir))
    return table.read()


def feature_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join model features from the feature table onto every scoring request."""
    return publish_scratch_features(spark, data_dir).lookup(
        read_requests(spark, data_dir)
    )


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model features and label from the feature table, without the customer key."""
    return publish_scratch_features(spark, data_dir).training_set(
        exclude=["customer_id"]
    )


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard tables and return their names and row counts."""
    return dashboard.refresh_dashboard(
        Warehouse.scratch(spark), read_events(spark, data_dir)
    )
