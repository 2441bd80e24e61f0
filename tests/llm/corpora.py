"""Small synthetic corpora and related test helpers."""

import random
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stakewatch import crosscheck
from stakewatch.sources.records import from_records
from tests.comparing import assert_same_rows

_SYLLABLES = "ba de fi go ha ke lu mo ne pa ri so tu ve".split()
# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "key",
    "_right_key",
    "Score",
    "words",
    "hash",
    "start",
    "width",
    "size",
    "name",
    "node",
    "root",
    "bucket",
    "block",
    "copies",
    "place",
    "spans",
    "positions",
    "position",
    "n_hit",
    "label",
    "site",
    "host",
    "before",
    "secrets",
    "fingerprint",
    "odd.name",
)


def generate_text(num_words: int, seed: int) -> str:
    rng = random.Random(seed)
    word_syllables = (
        rng.choices(_SYLLABLES, k=rng.randint(1, 3)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


LONG_TEXT = generate_text(60_000, seed=-1)
# Null, empty, blank and very long texts, a duplicate row, a duplicate ID and null IDs.
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\n"),
    (904, LONG_TEXT),
    *[(905, "Twice the SAME row, É and 😀 included")] * 2,
    (906, generate_text(30, seed=906)),
    (906, generate_text(30, seed=907)),
    (None, generate_text(30, seed=908)),
    (None, None),
]


def make_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id LONG, text STRING"
) -> DataFrame:
    columns = StructType.fromDDL(schema).names
    return from_records(
        spark, [dict(zip(columns, row)) for row in rows], schema
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(result_df: DataFrame, *replaced: str) -> None:
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    dtypes = dict(result_df.dtypes)
    assert all(
        dtypes[name] == "string" for name in CONFLICTING_COLUMNS if name not in replaced
    )


def assert_matches_reference_sql(
    result_df: DataFrame, query_name: str, data_dir: str
) -> None:
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        expected = connection.sql(crosscheck.load_sql_statement(query_name))
        assert result_df.columns == expected.columns
        assert_same_rows(result_df.collect(), expected.fetchall())


def brute_force_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components
