"""Readers for a data directory that stores each input as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from stakewatch import schemas


def _read(spark: SparkSession, data_dir: str, name: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the event history, typed but not cleaned."""
    return _read(spark, data_dir, "clickstream", schemas.EVENT_SCHEMA)


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the incremental feed: new and late-arriving events, redeliveries and corrections."""
    return _read(spark, data_dir, "clickstream_feed", schemas.FEED_SCHEMA)


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of unparsed CSV exports, one row per line."""
    return _read(spark, data_dir, "clickstream_lines", schemas.LINE_SCHEMA)


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the customer scoring requests submitted by other systems."""
    return _read(spark, data_dir, "score_requests", schemas.REQUEST_SCHEMA)


def read_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the trials from previous hyperparameter searches."""
    return _read(spark, data_dir, "tuning_trials", schemas.TRIAL_SCHEMA)


def read_trial_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scores that previous trials logged for held-out customers."""
    return _read(spark, data_dir, "trial_scores", schemas.TRIAL_SCORE_SCHEMA)
