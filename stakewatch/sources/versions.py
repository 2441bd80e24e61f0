"""Storage layout and commit protocol for versioned Parquet tables.

    <table>/v000002_1f0c9e4a/
        rows/                  base data from the last rebuild or compaction
        definition.json        written after the data; the latest version with one is current
        changes/v000001_.../   the rows inserted and the keys deleted by one change batch
        commits/v000001_...    commit marker written after that batch, which is ignored without it

Writes always go to a new folder, so an interrupted job cannot corrupt committed data.
"""

import json
import re
import uuid
from dataclasses import asdict, dataclass, field

from pyspark.sql import SparkSession

from stakewatch.sources import files

_VERSION_PATTERN = re.compile(r"v(\d+)_[0-9a-f]{8}")
_DEFINITION_FILE = "definition.json"


@dataclass(frozen=True)
class TableDefinition:
    """Metadata needed to register a table in a catalog and rewrite it with the same layout."""

    column_types: dict[str, str]
    partition_by: list[str]
    description: str = ""
    properties: dict[str, str] = field(default_factory=dict)
    cluster_by: str | None = None
    last_batch: int | None = None


@dataclass(frozen=True)
class TableVersion:
    """A committed version, its committed change batches, and the key columns used for deletes."""

    folder: str
    definition: TableDefinition
    changes: tuple[str, ...] = ()
    keys: tuple[str, ...] = ()
    last_batch: int | None = None


def number_of(name: str) -> int:
    """Parse the 1-based sequence number from a version or change batch name."""
    return int(_VERSION_PATTERN.fullmatch(name)[1])


def list_numbered_folders(spark: SparkSession, folder: str) -> list[str]:
    """List the version or change batch names in ``folder``, sorted by sequence number."""
    return sorted(
        filter(_VERSION_PATTERN.fullmatch, files.list_folder(spark, folder)),
        key=number_of,
    )


def create_next_folder(spark: SparkSession, parent: str) -> str:
    """Create a folder under ``parent`` with the next sequence number."""
    next_number = 1 + max(
        map(number_of, list_numbered_folders(spark, parent)), default=0
    )
    return files.create_owned_folder(
        spark, f"{parent}/v{next_number:06}_{uuid.uuid4().hex[:8]}"
    )


def get_current_version(spark: SparkSession, table_folder: str) -> TableVersion | None:
    """Return the latest committed version of a table, or ``None`` if there is none."""
    for name in reversed(list_numbered_folders(spark, table_folder)):
        folder = f"{table_folder}/{name}"
        if files.exists(spark, f"{folder}/{_DEFINITION_FILE}"):
            definition = TableDefinition(
                **json.loads(files.read_text(spark, f"{folder}/{_DEFINITION_FILE}"))
            )
            changes = list_numbered_folders(spark, f"{folder}/commits")
            if not changes:
                return TableVersion(
                    folder, definition, last_batch=definition.last_batch
                )
            last_commit = json.loads(
                files.read_text(spark, f"{folder}/commits/{changes[-1]}")
            )
            return TableVersion(
                folder,
                definition,
                tuple(changes),
                tuple(last_commit["keys"]),
                last_commit["batch"],
            )
    return None


def commit_version(
    spark: SparkSession, folder: str, definition: TableDefinition
) -> None:
    """Commit the version in ``folder`` by writing its definition file."""
    files.write_text_atomic(
        spark, f"{folder}/{_DEFINITION_FILE}", json.dumps(asdict(definition))
    )


def commit_changes(
    spark: SparkSession,
    version: TableVersion,
    folder: str,
    keys: tuple[str, ...],
    batch_id: int | None,
) -> None:
    """Commit the changes in ``folder``, recording their micro-batch ID, if any."""
    marker_path = f"{version.folder}/commits/{folder.rpartition('/')[2]}"
    files.write_text_atomic(
        spark, marker_path, json.dumps({"keys": keys, "batch": batch_id})
    )
