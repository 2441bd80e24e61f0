"""Test the warehouse state that table jobs persist, beyond the rows they return."""

import pytest

from stakewatch.functions.money import cast_decimals_to_double
from stakewatch.jobs import dashboard, feature_store
from stakewatch.jobs.feature_store import FeatureTable, PrimaryKeyError
from stakewatch.plans.features import customer_features
from stakewatch.schemas import EVENT_COLUMNS, LINE_SCHEMA
from stakewatch.sources.datasets import read_events
from stakewatch.sources.records import from_records
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.stopping import reopen_warehouse


def make_keyed_df(spark, *rows):
    records = [{"customer_id": key, "value": value} for key, value in rows]
    return from_records(spark, records, "customer_id STRING, value INT")


def test_published_and_rejected_rows_cover_all_feature_rows(
    spark, warehouse, hostile_dir
):
    events_df = read_events(spark, hostile_dir)
    table = feature_store.publish_from_events(warehouse, events_df)
    rejected_df = feature_store.write_rejected_rows(table, events_df)
    assert {row.reason for row in rejected_df.collect()} == {
        "null_key",
        "duplicate_key",
    }
    assert_same_rows(
        table.read().unionByName(rejected_df.drop("reason")).collect(),
        cast_decimals_to_double(customer_features(events_df)).collect(),
    )
    for current_warehouse in (warehouse, reopen_warehouse(warehouse)):
        current_warehouse.read(table.name)
        qualified_name = current_warehouse.name(table.name)
        assert (
            spark.catalog.getTable(qualified_name).description
            == feature_store.DESCRIPTION
        )
        properties = dict(spark.sql(f"SHOW TBLPROPERTIES {qualified_name}").collect())
        assert (properties["primary_key"], properties["hasPII"]) == (
            "customer_id",
            "False",
        )


def test_create_replaces_existing_feature_table(spark, warehouse):
    table = FeatureTable(warehouse)
    table.create(
        make_keyed_df(spark, *((f"old{i}", i) for i in range(50))),
        "old",
        {"stale": "yes"},
    )
    table.create(make_keyed_df(spark, ("new", 1)), "it's \\ new", {})
    assert table.read().collect() == [("new", 1)]
    assert (
        spark.catalog.getTable(warehouse.name(table.name)).description == "it's \\ new"
    )


@pytest.mark.parametrize("rows", [[("b", 1), ("b", 1)], [(None, 1)]])
def test_primary_key_violations_are_rejected(spark, warehouse, rows):
    table = FeatureTable(warehouse)
    table.create(make_keyed_df(spark, ("a", 1)), "", {})
    with pytest.raises(PrimaryKeyError):
        table.create(make_keyed_df(spark, *rows), "", {})
    with pytest.raises(PrimaryKeyError):
        table.upsert(make_keyed_df(spark, *rows))
    assert table.read().collect() == [("a", 1)]


def test_upsert_reports_changes_and_is_idempotent(spark, warehouse):
    table = FeatureTable(warehouse)
    table.create(
        make_keyed_df(spark, ("same", None), ("changed", None), ("unnamed", 1)), "", {}
    )
    original_files = set(table.read().inputFiles())
    updates_df = make_keyed_df(spark, ("same", None), ("changed", 2), ("new", 3))
    assert dict(table.upsert(updates_df).collect()) == {
        "changed": "updated",
        "new": "inserted",
    }
    assert FeatureTable(reopen_warehouse(warehouse)).upsert(updates_df).isEmpty()
    assert dict(table.read().collect()) == {
        "same": None,
        "changed": 2,
        "new": 3,
        "unnamed": 1,
    }
    assert original_files < set(table.read().inputFiles())
    assert spark.table(warehouse.name(table.name)).columns == ["customer_id", "value"]


def test_lookup_requires_primary_key(spark, warehouse):
    df = make_keyed_df(spark, ("a", 1), ("a", 2))
    FeatureTable(warehouse, keys=("customer_id", "value")).create(df, "", {})
    with pytest.raises(PrimaryKeyError):
        FeatureTable(warehouse).lookup(df.select("customer_id"), ["value"])


def test_training_set_accepts_external_labels(spark, warehouse):
    table = FeatureTable(warehouse)
    table.create(make_keyed_df(spark, ("a", 7)), "", {})
    labels_df = make_keyed_df(spark, ("a", 1), ("stranger", 0)).withColumnRenamed(
        "value", "churned"
    )
    training_df = table.training_set(labels_df, ["value"], exclude=["customer_id"])
    assert training_df.columns == ["value", "churned"]
    assert_same_rows(training_df.collect(), [(7, 1), (None, 0)])


def test_dashboard_datasets_match_reports(spark, warehouse, hostile_dir):
    row_counts = dict(
        dashboard.refresh_dashboard(
            warehouse, read_events(spark, hostile_dir)
        ).collect()
    )
    assert row_counts == {table: warehouse.read(table).count() for table in row_counts}
    assert row_counts.pop("dashboard_headline") == 1
    for table in row_counts:
        assert_matches_sql(
            warehouse.read(table), table.removeprefix("dashboard_"), hostile_dir
        )
