"""A catalog database of Parquet tables under one storage folder."""

import dataclasses
import logging
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from stakewatch.operators.joins import MAX_BROADCAST_DIGESTS
from stakewatch.sources import files, versions
from stakewatch.sources.versions import TableDefinition, TableVersion

# Files of at least this size are not worth compacting.
FULL_FILE_BYTES = 16 * 2**20
_MIN_BATCHES_TO_COMPACT = 10

_log = logging.getLogger(__name__)


class TableConflictError(ValueError):
    """Raised when a write would corrupt an existing table or other files at its location."""


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_identifiers(names: Iterable[str]) -> str:
    return ", ".join(map(_quote_identifier, names))


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def rebalance_for_write(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Rebalance by the partition columns to avoid small files. Skewed partitions are split."""
    return df.hint("rebalance", *partition_by)


def _write(df: DataFrame, folder: str, definition: TableDefinition) -> None:
    options = {}
    if definition.cluster_by:
        sort_cols = [*definition.partition_by, definition.cluster_by]
        # Range partition on the other columns too, so a skewed value can span several files.
        other_cols = (name for name in df.columns if name not in sort_cols)
        df = df.repartitionByRange(*sort_cols, *other_cols).sortWithinPartitions(
            *sort_cols
        )
        options = {
            f"parquet.bloom.filter.enabled#{definition.cluster_by}": "true",
            "parquet.bloom.filter.adaptive.enabled": "true",
        }
    df.write.partitionBy(*definition.partition_by).options(**options).parquet(folder)


class Warehouse:
    """The tables of one deployment, queryable in SQL as ``database.table``.

    Each table is exposed as a view over its Parquet folders, which are registered in a second
    database. The view hides partition columns and applies uncompacted change batches
    (merge-on-read). Metadata is stored with the data, so jobs resume without a persistent metastore.

    A table supports one writer at a time. Obsolete files are deleted if this process wrote them,
    and otherwise listed by :meth:`retired_folders`.
    """

    def __init__(self, spark: SparkSession, database: str, root: str):
        self.spark = spark
        self.database = database
        self.root = files.qualify_path(spark, root)
        self._files_database = _quote_identifier(f"{database}_files")
        self._registered: dict[str, TableVersion] = {}
        for name in (_quote_identifier(database), self._files_database):
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {_quote_literal(self.root)}"
            )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse whose files are deleted when the application exits."""
        return cls(
            spark,
            f"stakewatch_{uuid.uuid4().hex[:12]}",
            files.create_scratch_folder(spark),
        )

    def name(self, table: str) -> str:
        """Return the table's quoted, fully qualified SQL name."""
        return f"{_quote_identifier(self.database)}.{_quote_identifier(table)}"

    def path(self, *parts: str) -> str:
        """Build a path under the warehouse root."""
        return "/".join([self.root, *parts])

    def tables(self) -> list[str]:
        """List the names of all tables under the warehouse root."""
        return sorted(filter(self.exists, files.list_folder(self.spark, self.root)))

    def use(self) -> None:
        """Register all tables and set the current database, so SQL can use unqualified names."""
        for table in self.tables():
            self._open(table)
        self.spark.sql(f"USE {_quote_identifier(self.database)}")

    def exists(self, table: str) -> bool:
        """Return whether the table exists under the warehouse root."""
        return self._version(table) is not None

    def read(self, table: str) -> DataFrame:
        """Read the table's current contents through its SQL view."""
        self._open(table)
        return self.spark.table(self.name(table))

    def read_partitioned(self, table: str) -> DataFrame:
        """Like :meth:`read`, but include the partition columns to allow partition pruning."""
        version = self._open(table)
        return self.spark.sql(self._select(version, version.definition.column_types))

    def properties(self, table: str) -> dict[str, str]:
        """Return the stored table properties."""
        return self._open(table).definition.properties

    def create(
        self, table: str, template_df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Create an empty table with the schema of ``template_df`` unless a matching one exists."""
        if version := self._version(table):
            layout = (
                set(version.definition.column_types),
                version.definition.partition_by,
            )
            if layout != (set(template_df.columns), list(partition_by)):
                raise TableConflictError(
                    f"{self.name(table)} exists with other columns or partitions. "
                    "Give this job a database and storage folder of its own."
                )
        elif self.spark.catalog.tableExists(self.name(table)):
            raise TableConflictError(
                f"{self.name(table)} is stored outside {self.root}."
            )
        else:
            self._rebuild(
                table,
                None,
                TableDefinition(dict(template_df.dtypes), list(partition_by)),
            )

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        description: str = "",
        properties: Mapping[str, str] | None = None,
        cluster_by: str | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """Create or overwrite the table with ``df``, and return the written table.

        The previous version stays readable until all rows are written and ``check`` has validated
        them without raising. With ``cluster_by``, each file covers a narrow range of that column,
        which enables data skipping when filtering on it.
        """
        definition = TableDefinition(
            dict(df.dtypes),
            list(partition_by),
            description,
            dict(properties or {}),
            cluster_by,
        )
        self._rebuild(table, df, definition, check)
        return self.spark.table(self.name(table))

    def clear(self, table: str) -> None:
        """Truncate the table."""
        self._rebuild(table, None, self._open(table).definition)

    def append(
        self, table: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Append rows to an append-only table, creating it if it does not exist."""
        self.create(table, df, partition_by)
        target = self._rows_table(self._open(table))
        columns = self.spark.table(target).columns
        df.selectExpr(*map(_quote_identifier, columns)).write.insertInto(target)
        self.spark.catalog.refreshTable(target)

    def change(
        self,
        table: str,
        added: DataFrame,
        removed: DataFrame | None = None,
        batch: int | None = None,
    ) -> None:
        """Atomically delete the rows whose key is in ``removed`` and insert the rows in ``added``.

        Only the changes are written, so the cost scales with their size rather than the table's.
        The columns of ``removed`` form the key, which must be the same in every call and is compared
        with null-safe equality. Pass the micro-batch ID as ``batch`` to make retries idempotent.
        """
        version = self._open(table)
        if batch is not None and batch == version.last_batch:
            return
        changes_df, keys = added.selectExpr("*", "'add' AS change_kind"), version.keys
        if removed is not None:
            keys = tuple(removed.columns)
            if version.keys not in ((), keys):
                raise TableConflictError(
                    f"{self.name(table)} has changes by {version.keys}."
                )
            deletes_df = removed.selectExpr("*", "'remove' AS change_kind")
            changes_df = changes_df.unionByName(deletes_df, allowMissingColumns=True)
        cast_cols = [
            changes_df[name].cast(dtype)
            for name, dtype in version.definition.column_types.items()
        ]

        folder = versions.create_next_folder(self.spark, f"{version.folder}/changes")
        with files.released_on_failure(self.spark, folder):
            rebalance_cols = ["change_kind", *version.definition.partition_by]
            rebalanced_df = rebalance_for_write(
                changes_df.select(*cast_cols, "change_kind"), rebalance_cols
            )
            rebalanced_df.write.partitionBy("change_kind").parquet(
                folder, mode="append"
            )
        if any(
            name.startswith("change_kind")
            for name in files.list_folder(self.spark, folder)
        ):
            versions.commit_changes(self.spark, version, folder, keys, batch)
            self._open(table)
        else:
            files.remove_owned_folder(self.spark, folder)

    def compact(self, table: str) -> bool:
        """Merge small files and purge deleted rows, without changing the table's contents.

        Returns whether the table was rewritten. Does nothing if compaction would not help.
        """
        version = self._open(table)
        df = self.spark.sql(self._select_in_place(version))
        if not version.changes:
            parent_folders = [path.rpartition("/")[0] for path in df.inputFiles()]
            num_full_files = (
                files.get_folder_size(self.spark, version.folder) // FULL_FILE_BYTES
            )
            if len(parent_folders) <= len(set(parent_folders)) + num_full_files:
                return False
        definition = dataclasses.replace(
            version.definition, last_batch=version.last_batch
        )
        if not definition.cluster_by:
            df = rebalance_for_write(df, definition.partition_by)
        self._rebuild(table, df, definition)
        return True

    def compact_if_due(self, table: str) -> None:
        """Compact once there are enough change batches and they reach the size of the base data.

        The size threshold bounds write amplification.
        """
        version = self._open(table)
        if len(version.changes) >= _MIN_BATCHES_TO_COMPACT:
            change_bytes = files.get_folder_size(
                self.spark, f"{version.folder}/changes"
            )
            if change_bytes >= files.get_folder_size(
                self.spark, f"{version.folder}/rows"
            ):
                self.compact(table)

    def retired_folders(self, table: str) -> list[str]:
        """List the superseded version folders left by earlier runs. They are no longer read."""
        names = versions.list_numbered_folders(self.spark, self.path(table))
        folders = [self.path(table, name) for name in names]
        return folders[: folders.index(self._open(table).folder)]

    def _version(self, table: str) -> TableVersion | None:
        return versions.get_current_version(self.spark, self.path(table))

    def _rebuild(
        self,
        table: str,
        df: DataFrame | None,
        definition: TableDefinition,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        spark = self.spark
        table_folder = self.path(table)
        previous_version = self._version(table)
        if len(files.list_folder(spark, table_folder)) > len(
            versions.list_numbered_folders(spark, table_folder)
        ):
            raise TableConflictError(
                f"{table_folder} holds files that are no table of this warehouse."
            )
        folder = versions.create_next_folder(spark, table_folder)
        with files.released_on_failure(spark, folder):
            if df is None:
                files.ensure_folder(spark, f"{folder}/rows")
            else:
                _write(df, f"{folder}/rows", definition)
            if check:
                check(spark.read.schema(df.schema).parquet(f"{folder}/rows"))
        versions.commit_version(spark, folder, definition)
        self._open(table)
        if previous_version:
            for name in (
                self._rows_table(previous_version),
                self._changes_table(previous_version),
            ):
                spark.sql(f"DROP TABLE IF EXISTS {name}")
            if not files.remove_owned_folder(spark, previous_version.folder):
                _log.info(
                    "%s is no longer read, and may be deleted", previous_version.folder
                )

    def _rows_table(self, version: TableVersion, suffix: str = "") -> str:
        table, name = version.folder.split("/")[-2:]
        return f"{self._files_database}.{_quote_identifier(f'{table}_{name}{suffix}')}"

    def _changes_table(self, version: TableVersion) -> str:
        return self._rows_table(version, "_changes")

    def _select_held(
        self, version: TableVersion, columns: Iterable[str], join_clause: str = ""
    ) -> str:
        """Build SQL for base and inserted rows, ignoring deletes. ``join_clause`` can filter them."""
        base_table = self._rows_table(version)
        changes_table = self._changes_table(version)
        if not version.changes:
            return (
                f"SELECT {_quote_identifiers(columns)} FROM {base_table} {join_clause}"
            )
        all_cols = _quote_identifiers(version.definition.column_types)
        return f"""SELECT {_quote_identifiers(columns)} FROM (
            SELECT {all_cols}, 0 AS change_number FROM {base_table}
            UNION ALL
            SELECT {all_cols}, change_number FROM {changes_table} WHERE change_kind = 'add') AS held
            {join_clause}"""

    def _select(
        self, version: TableVersion, columns: Iterable[str], join_clause: str = ""
    ) -> str:
        """Build SQL for base and inserted rows, excluding those deleted by a later batch."""
        query = self._select_held(version, columns, join_clause)
        if not version.keys:
            return query
        changes_table = self._changes_table(version)
        keys = _quote_identifiers(version.keys)
        key_conditions = (
            f"held.{key} <=> removed.{key}"
            for key in map(_quote_identifier, version.keys)
        )
        return f"""{query} LEFT ANTI JOIN (
            SELECT {keys}, max(change_number) AS removed_by FROM {changes_table}
            WHERE change_kind = 'remove' GROUP BY {keys}) AS removed
            ON {' AND '.join(key_conditions)} AND change_number < removed_by"""

    def _select_in_place(self, version: TableVersion) -> str:
        """Like :meth:`_select` for all columns, but apply deletes without a full-table shuffle.

        Hashes of the deleted keys are broadcast, and only rows with a matching hash are joined on
        the key. Falls back to :meth:`_select` if there are too many hashes to broadcast.
        """
        columns = version.definition.column_types
        key_hash = f"xxhash64({_quote_identifiers(version.keys)})"
        deletes_sql = f"""SELECT {key_hash} AS removed_digest FROM {self._changes_table(version)}
            WHERE change_kind = 'remove'"""
        if (
            not version.keys
            or self.spark.sql(deletes_sql).count() > MAX_BROADCAST_DIGESTS
        ):
            return self._select(version, columns)
        broadcast_sql = (
            f"SELECT /*+ BROADCAST(digests) */ * FROM ({deletes_sql}) AS digests"
        )
        join_clause = (
            f"JOIN ({broadcast_sql}) AS suspected ON {key_hash} = removed_digest"
        )
        unmatched_sql = self._select_held(version, columns, f"LEFT ANTI {join_clause}")
        return f"{unmatched_sql} UNION ALL {self._select(version, columns, f'LEFT SEMI {join_clause}')}"

    def _open(self, table: str) -> TableVersion:
        """Sync the catalog with the table's current version, and return that version."""
        version = self._version(table)
        if version is None:
            raise LookupError(f"{self.root} holds no table {table}.")
        if self._registered.get(table) != version:
            self._register_files(version)
            self._register_view(table, version)
            self._registered[table] = version
        self.spark.catalog.refreshTable(self._rows_table(version))
        return version

    def _register_files(self, version: TableVersion) -> None:
        spark, definition = self.spark, version.definition
        schema = ", ".join(
            f"{_quote_identifier(n)} {t}" for n, t in definition.column_types.items()
        )
        base_table = self._rows_table(version)
        changes_table = self._changes_table(version)
        if not spark.catalog.tableExists(base_table):
            partition_cols = _quote_identifiers(definition.partition_by)
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {base_table} ({schema}) USING parquet "
                f"{partition_cols and f'PARTITIONED BY ({partition_cols})'} "
                f"LOCATION {_quote_literal(f'{version.folder}/rows')}"
            )
            if partition_cols:
                spark.catalog.recoverPartitions(base_table)
        if version.changes:
            folder = f"{version.folder}/changes"
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {changes_table} ({schema}) USING parquet "
                f"PARTITIONED BY (change_number INT, change_kind STRING) LOCATION {_quote_literal(folder)}"
            )
            partition_specs = (
                f"PARTITION (change_number = {versions.number_of(name)}, change_kind = '{kind}') "
                f"LOCATION {_quote_literal(f'{folder}/{name}/change_kind={kind}')}"
                for name in version.changes
                for kind in ("add", "remove")
            )
            spark.sql(
                f"ALTER TABLE {changes_table} ADD IF NOT EXISTS {' '.join(partition_specs)}"
            )

    def _register_view(self, table: str, version: TableVersion) -> None:
        definition, clauses = version.definition, []
        if definition.description:
            clauses.append(f"COMMENT {_quote_literal(definition.description)}")
        if definition.properties:
            pairs = (
                f"{_quote_literal(key)} = {_quote_literal(value)}"
                for key, value in definition.properties.items()
            )
            clauses.append(f"TBLPROPERTIES ({', '.join(pairs)})")
        view_cols = [
            name
            for name in definition.column_types
            if name not in definition.partition_by
        ]
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name(table)} {' '.join(clauses)} "
            f"AS {self._select(version, view_cols)}"
        )
