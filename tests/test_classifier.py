"""Tests for the boosted-tree model: data splits, training, tuning, persistence and scoring."""

import math
import os
import threading
from datetime import date

import pandas as pd
import pytest
from stakewatch.jobs.feature_store import FeatureTable
from stakewatch.jobs.queries import publish_scratch_features
from stakewatch.ml import early_warning, metrics, queries
from stakewatch.ml.splits import IS_TEST, IS_TRAIN, with_fold, with_split
from stakewatch.schemas import LABEL
from stakewatch.sources.records import from_records
from tests.inventing import make_bet, make_event, make_events_df
from tests.judging import average_precision, lift


@pytest.fixture(scope="module")
def features(spark, sample_dir):
    return publish_scratch_features(spark, sample_dir)


@pytest.fixture(scope="module")
def labelled(features):
    return features.training_set()


def collect_scores(model, df) -> dict:
    return dict(model.score(df).select("customer_id", "risk_score").collect())


def test_average_precision_treats_tied_scores_as_one_threshold(spark):
    cases = zip([1, 0, 1, 0, 1], [0.9, 0.8, 0.8, 0.4, 0.3])
    records = [{LABEL: label, "score": score} for label, score in cases]
    scored = from_records(spark, records, f"{LABEL} INT, score DOUBLE")
    assert metrics.average_precision(scored).first() == (5, 3, pytest.approx(34 / 45))


def test_splits_have_expected_sizes_and_are_independent_of_partitioning(spark):
    count = 30_000
    customers = spark.range(count).selectExpr("concat('p', id) AS customer_id")
    assigned, repartitioned = (
        with_fold(with_split(df), 3) for df in (customers, customers.repartition(7))
    )
    assert assigned.exceptAll(repartitioned).isEmpty()
    tolerance = 1 + 2 * math.sqrt(count)
    assert abs(assigned.where(IS_TEST).count() - 0.33 * count) <= tolerance
    assert dict(assigned.groupBy("fold").count().collect()) == pytest.approx(
        dict.fromkeys(range(3), count / 3), abs=tolerance
    )


def test_early_warning_features_exclude_events_on_or_after_cutoff(spark):
    before, after = "2022-05-31", "2022-06-01"
    history = make_events_df(
        spark,
        *(
            make_bet(customer, before)
            for customer in ("quiet", "escalating", "flagged early")
        ),
        make_bet("escalating", after, wager=5000),
        make_event("deposit", "escalating", after, deposit_amount=5000),
        make_event("flagged_high_risk", "escalating", after),
        make_event("flagged_high_risk", "flagged early", before),
        make_event("flagged_high_risk", "quiet", "unreadable"),
        make_event("deposit", "never bet", before),
        make_bet("newcomer", after),
    )
    escalating, quiet = sorted(
        early_warning.build_customer_snapshot(history, date(2022, 6, 1)).collect()
    )
    assert (escalating[:2], quiet[:2]) == (("escalating", 1), ("quiet", 0))
    assert escalating[2:] == quiet[2:]


def test_early_warning_outperforms_random_baseline(spark):
    scored = queries.early_warning_model(
        spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    )
    assert not scored.where(IS_TRAIN).isEmpty()
    test_set = scored.where(IS_TEST).toPandas()
    assert lift(test_set.flagged_later, test_set.risk_score) >= 1.5
