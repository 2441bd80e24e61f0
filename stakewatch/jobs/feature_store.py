"""Publish, upsert and lookup operations for feature tables with primary keys."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from stakewatch.functions.money import cast_decimals_to_double
from stakewatch.jobs.medallion import GOLD_TABLE
from stakewatch.operators.joins import lookup_join, salted_lookup_join
from stakewatch.operators.lineage import materialize, materialized
from stakewatch.operators.repeat import repeat_rows
from stakewatch.plans import silver
from stakewatch.plans.customers import first_registrations, duplicate_registrations
from stakewatch.plans.facts import event_facts
from stakewatch.plans.features import compute_features, keyed_features
from stakewatch.plans.quality import find_key_violations
from stakewatch.plans.revenue import MONTH_KEY, SPEND_COLUMNS, monthly_spend
from stakewatch.schemas import LABEL, MODEL_FEATURES
from stakewatch.sources.warehouse import Warehouse

FEATURES_TABLE = "customer_features"
MONTHLY_FEATURES_TABLE = "customer_monthly_features"
REJECTS_TABLE = "customer_features_rejects"

# Catalog metadata for the customer feature table.
DESCRIPTION = "Customer demographics and activity features"
TAGS = {"hasPII": "False"}

_PRIMARY_KEY = "primary_key"


class PrimaryKeyError(ValueError):
    """Raised when key columns contain nulls or duplicates, or are not the table's primary key."""


class FeatureLookup(NamedTuple):
    """A source table, its join keys and the feature columns to read from it."""

    table: str
    keys: Sequence[str]
    features: Sequence[str]


CUSTOMER_LOOKUP = FeatureLookup(FEATURES_TABLE, ("customer_id",), MODEL_FEATURES)
MONTHLY_LOOKUP = FeatureLookup(MONTHLY_FEATURES_TABLE, MONTH_KEY, SPEND_COLUMNS)


@dataclass(frozen=True)
class FeatureTable:
    """A feature table with ``keys`` as its primary key."""

    warehouse: Warehouse
    name: str = FEATURES_TABLE
    keys: Sequence[str] = ("customer_id",)

    def create(self, df: DataFrame, description: str, tags: Mapping[str, str]) -> None:
        """Create or replace the table with ``df``. A primary key violation leaves it unchanged."""
        properties = {**tags, _PRIMARY_KEY: ",".join(self.keys)}
        self.warehouse.replace(
            self.name, df, (), description, properties, check=self._check_key
        )

    def upsert(
        self, df: DataFrame, recomputed_keys: DataFrame | None = None
    ) -> DataFrame:
        """Upsert ``df`` by primary key and return the changed keys with a ``change_type``.

        ``recomputed_keys`` holds the distinct keys that ``df`` was computed for. Any of those
        keys missing from ``df`` are deleted. Only changed rows are written.
        """
        keys = list(self.keys)
        row_struct = f"struct({', '.join(df.columns)})"
        target_df = self.read().selectExpr(*keys, f"{row_struct} AS stored")
        change_type = "if(stored IS NULL, 'inserted', if(given, 'updated', 'deleted'))"
        with materialized(df) as input_df:
            self._check_key(input_df)
            source_df = input_df.selectExpr("*", "true AS given")
            if recomputed_keys is not None:
                source_df = source_df.join(recomputed_keys, keys, "full")
            changes = materialize(
                source_df.join(target_df, keys, "left")
                .filter(f"NOT stored <=> if(given, {row_struct}, NULL)")
                .selectExpr(*df.columns, f"{change_type} AS change_type")
            )
        self.warehouse.change(
            self.name,
            added=changes.filter("change_type != 'deleted'").drop("change_type"),
            removed=changes.filter("change_type != 'inserted'").select(*keys),
        )
        return changes.select(*keys, "change_type")

    def read(self) -> DataFrame:
        """Read the full feature table."""
        return self.warehouse.read(self.name)

    def source_of(self, features: Sequence[str] = MODEL_FEATURES) -> FeatureLookup:
        """Return a :class:`FeatureLookup` for the given features of this table."""
        return FeatureLookup(self.name, self.keys, features)

    def lookup(
        self, df: DataFrame, features: Sequence[str] = MODEL_FEATURES
    ) -> DataFrame:
        """Join features from this table onto ``df``. See :func:`lookup_features`."""
        return lookup_features(self.warehouse, df, [self.source_of(features)])

    def training_set(
        self,
        labels: DataFrame | None = None,
        features: Sequence[str] = MODEL_FEATURES,
        exclude: Sequence[str] = (),
    ) -> DataFrame:
        """Build a training set from this table. See :func:`training_set`.

        By default, labels are derived from the table: 1 for a customer with any flag, else 0.
        """
        if labels is None:
            labels = self.read().selectExpr(*self.keys, f"int({LABEL} > 0) AS {LABEL}")
        return training_set(self.warehouse, labels, [self.source_of(features)], exclude)

    def _check_key(self, df: DataFrame) -> None:
        if violations := find_key_violations(df, self.keys).take(3):
            details = "; ".join(
                f"{row.violation} {row[: len(self.keys)]}" for row in violations
            )
            raise PrimaryKeyError(
                f"{', '.join(self.keys)} is not a key of {self.name}: {details}"
            )


def lookup_features(
    warehouse: Warehouse,
    df: DataFrame,
    lookups: Sequence[FeatureLookup],
    repeats: bool = True,
) -> DataFrame:
    """Left-join each lookup's features onto ``df``, preserving its row count.

    Unmatched keys get null features. Hot keys are salted across tasks to avoid skew. If there can
    be no hot keys, set ``repeats=False`` to skip counting key frequencies.
    """
    join = salted_lookup_join if repeats else lookup_join
    for table, join_keys, features in lookups:
        if warehouse.properties(table).get(_PRIMARY_KEY) != ",".join(join_keys):
            raise PrimaryKeyError(
                f"{', '.join(join_keys)} is not the primary key of {table}."
            )
        df = join(df, warehouse.read(table).select(*join_keys, *features), join_keys)
    return df


def training_set(
    warehouse: Warehouse,
    labels: DataFrame,
    lookups: Sequence[FeatureLookup],
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Build a training set of keys, features and labels, dropping the columns in ``exclude``."""
    keys = dict.fromkeys(key for lookup in lookups for key in lookup.keys)
    features = [name for lookup in lookups for name in lookup.features]
    non_key_columns = [name for name in labels.columns if name not in keys]
    examples = lookup_features(warehouse, labels, lookups, repeats=False)
    return examples.select(*keys, *features, *non_key_columns).drop(*exclude)


def _publish_features(warehouse: Warehouse, features: DataFrame) -> FeatureTable:
    table = FeatureTable(warehouse)
    table.create(cast_decimals_to_double(features), DESCRIPTION, TAGS)
    return table


def publish_from_events(warehouse: Warehouse, events: DataFrame) -> FeatureTable:
    """Publish features for every registered customer directly from raw events."""
    return _publish_features(warehouse, keyed_features(events))


def publish_from_tables(warehouse: Warehouse) -> FeatureTable:
    """Publish features for every registered customer from the stored silver and gold tables."""
    customers = first_registrations(warehouse.read(silver.REGISTRATIONS.name))
    bets = warehouse.read(silver.BETS.name)
    gold = warehouse.read(GOLD_TABLE)
    return _publish_features(warehouse, compute_features(customers, bets, gold))


def publish_monthly(warehouse: Warehouse, events: DataFrame) -> FeatureTable:
    """Publish wager, loss, deposit and withdrawal totals per customer and active month."""
    table = FeatureTable(warehouse, MONTHLY_FEATURES_TABLE, MONTH_KEY)
    table.create(monthly_spend(event_facts(events)), "Customer spend by month", TAGS)
    return table


def write_rejected_rows(table: FeatureTable, events: DataFrame) -> DataFrame:
    """Write feature rows for duplicate and null-key registrations to the rejects table."""
    duplicates = duplicate_registrations(events).drop("date")
    features = table.read().drop(
        *(name for name in duplicates.columns if name not in table.keys)
    )
    reason = "if(customer_id IS NULL, 'null_key', 'duplicate_key') AS reason"
    rejects = (
        lookup_join(duplicates, features, table.keys).fillna(0).selectExpr("*", reason)
    )
    return table.warehouse.replace(
        REJECTS_TABLE, repeat_rows(rejects, "copies", duplicates.columns)
    )
