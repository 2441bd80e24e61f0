"""Per-stage and end-to-end tests for the corpus pipeline.

The synthetic corpora contain toxic text, duplicates, benchmark items and secrets.
"""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stakewatch.llm import stages, tables
from stakewatch.llm.__main__ import main
from stakewatch.sources import files
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    make_df,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_TEXT = generate_text(30, seed=5000)


def write_corpus(spark, data_dir, rows, toxic_ids=()) -> str:
    documents = make_df(spark, rows).selectExpr(
        "*",
        "string(nullif(doc_id % 3, 0)) AS source",
        "bigint(length(text)) AS n_chars",
    )
    labels = documents.select(
        "doc_id", F.col("doc_id").isin(*toxic_ids).cast("int").alias("toxic")
    )
    benchmark = make_df(spark, [(1, BENCHMARK_TEXT)], "item_id LONG, text STRING")
    tables = {
        "documents": with_conflicting_columns(documents),
        "labels": labels,
        "benchmark": benchmark,
    }
    for name, table in tables.items():
        table.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


def test_each_stage_removes_expected_content(spark, tmp_path, monkeypatch):
    clean = [(n, generate_text(60, n)) for n in range(150)]
    toxic = [
        (n, f"{generate_text(30, n)} nitwit {generate_text(30, -n)}")
        for n in range(200, 230)
    ]
    duplicates = [(300, clean[0][1].upper()), (301, clean[0][1])]
    contaminated_row = (400, f"{generate_text(40, 400)} {BENCHMARK_TEXT}")
    secret_row = (500, "ba password=0123456789abcdef de")
    rows = [*clean, *toxic, *duplicates, contaminated_row, secret_row, *EDGE_CASE_ROWS]
    data_dir = write_corpus(spark, tmp_path, rows, [n for n, _ in toxic])

    stage_outputs = []
    original_materialize = corpus_pipeline.materialize_in

    def materialize_and_record(documents, output_dir):
        materialized = original_materialize(documents, output_dir)
        stage_outputs.append(
            (output_dir, materialized.dtypes, materialized["doc_id", "text"].collect())
        )
        return materialized

    monkeypatch.setattr(corpus_pipeline, "materialize_in", materialize_and_record)
    sequence = corpus_pipeline.run(spark, data_dir)

    output_dirs, schemas, (non_toxic, deduplicated, decontaminated, redacted) = zip(
        *stage_outputs
    )
    assert [files.exists(spark, output_dir) for output_dir in output_dirs] == [
        False,
        False,
        False,
        True,
    ]
    assert schemas == (spark.read.parquet(f"{data_dir}/documents.parquet").dtypes,) * 4
    assert set(rows) - set(non_toxic) == set(toxic) and len(non_toxic) == len(
        rows
    ) - len(toxic)
    assert set(non_toxic) - set(deduplicated) == {
        *duplicates,
        (902, ""),
        (903, " \t\n"),
        (None, None),
    }
    assert set(deduplicated) - set(decontaminated) == {contaminated_row} and len(
        set(deduplicated)
    ) == len(deduplicated)
    assert set(decontaminated) ^ set(redacted) == {
        secret_row,
        (500, "ba password=[REDACTED] de"),
    }

    assert_conflicting_columns_preserved(sequence, "position")
    mixed = sequence.toPandas()
    assert set(mixed.text) <= {text for _, text in redacted}
    assert (
        mixed.n_chars == mixed.text.map(len)
    ).all() and mixed.position.is_monotonic_increasing
    assert set(mixed.text.value_counts()) <= {1, 2} and set(mixed.epoch) == {0, 1}


def run_single_stage(spark, stage, data_dir) -> Counter:
    """Run one stage and count its (doc_id, text) pairs, asserting other columns are unchanged."""
    extra_columns = {
        "meta": F.expr("map('tags', array(doc_id))"),
        "lang": F.lit(None).cast("string"),
    }
    documents = tables.read_documents(spark, data_dir).withColumns(extra_columns)
    result = stage(spark, documents, data_dir)
    assert result.dtypes == documents.dtypes
    rows = result.collect()
    assert all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)
    assert all(row.meta == {"tags": [row.doc_id]} for row in rows)
    return Counter((row.doc_id, row.text) for row in rows)


def test_removes_toxic_rows_with_duplicate_null_or_shared_ids(spark, tmp_path):
    clean = [*((n, generate_text(60, n)) for n in range(150)), *EDGE_CASE_ROWS]
    toxic = [
        (n, f"{generate_text(30, n)} nitwit {generate_text(30, -n)}")
        for n in range(200, 230)
    ]
    unlabelled = [
        (None, "ba n1tw1t"),
        (906, "de nitwit"),
        *[(300, "go n i t w i t")] * 2,
    ]
    data_dir = write_corpus(
        spark, tmp_path, clean + toxic + unlabelled, [n for n, _ in toxic]
    )
    assert run_single_stage(spark, stages.remove_toxic, data_dir) == Counter(clean)


def test_deduplication_keeps_one_row_per_group_with_duplicate_null_or_shared_ids(
    spark, tmp_path
):
    duplicates = [
        (None, generate_text(30, seed=906)),
        (907, generate_text(30, seed=907).upper()),
    ]
    data_dir = write_corpus(spark, tmp_path, EDGE_CASE_ROWS + duplicates)
    expected = set(EDGE_CASE_ROWS) - {(902, ""), (903, " \t\n"), (None, None)}
    assert run_single_stage(spark, stages.remove_near_duplicates, data_dir) == Counter(
        expected
    )


def test_removes_rows_with_at_least_five_percent_contamination(spark, tmp_path):
    clean = [*EDGE_CASE_ROWS, (1, f"{BENCHMARK_TEXT} {generate_text(571, 1)}")]
    contaminated = [
        (2, f"{BENCHMARK_TEXT} {generate_text(570, 2)}"),
        (None, BENCHMARK_TEXT),
        (906, BENCHMARK_TEXT),
        *[(3, BENCHMARK_TEXT.upper())] * 2,
    ]
    data_dir = write_corpus(spark, tmp_path, clean + contaminated)
    assert run_single_stage(spark, stages.remove_contaminated, data_dir) == Counter(
        clean
    )


def test_redaction_keeps_all_rows_and_scans_long_text_in_full(spark, tmp_path):
    templates = [
        (None, "token: {}"),
        (906, LONG_TEXT + " secret={}"),
        *[(1, "😀 api_key = {}")] * 2,
    ]
    # Dummy key, not a real credential.
    secret_rows = [
        (n, template.format("made-up-key-0123")) for n, template in templates
    ]
    redacted = [(n, template.format("[REDACTED]")) for n, template in templates]
    data_dir = write_corpus(spark, tmp_path, EDGE_CASE_ROWS + secret_rows)
    assert run_single_stage(spark, stages.redact_secrets, data_dir) == Counter(
        EDGE_CASE_ROWS + redacted
    )


def test_mixing_keeps_duplicate_rows_and_skips_blank_text(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, EDGE_CASE_ROWS)
    sequence = stages.mix_sources(
        spark, tables.read_documents(spark, data_dir), data_dir
    )
    assert_conflicting_columns_preserved(sequence, "position")
    rows = sequence.collect()
    assert [row.position for row in rows] == sorted(row.position for row in rows)
    # The long text inflates the budget enough that the other sources run for two epochs.
    assert Counter(row.doc_id for row in rows) == {904: 1, 905: 4, 906: 4, None: 2}


@pytest.mark.parametrize("rows", [[], [(None, None)]], ids=["no rows", "only nulls"])
def test_empty_or_all_null_corpus_returns_empty_sequence(spark, tmp_path, rows):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows)).collect() == []
    )


def test_cli_runs_query(spark, sample_dir, tmp_path):
    main(["page_texts", sample_dir, str(tmp_path / "texts")])
    assert spark.read.parquet(str(tmp_path / "texts")).where("n_chars > 0").count() > 0
