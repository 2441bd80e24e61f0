"""Predefined corpus queries. Each applies one operator to a full table in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakewatch.llm import (
    backoff,
    decontamination,
    embedding_dedup,
    html_extraction,
    mixing,
    quality,
    secret_scan,
    simhash,
    tables,
    toxicity,
    url_filter,
)
from stakewatch.llm.labelling import held_out, get_training_labels

# Training starts on a uniform mix and shifts to higher-weight sources. Mean weights are 5, 2 and 1.
CURRICULUM = ((1, 5, 9), (1, 2, 3), (1, 1, 1))
URL_RULES = (
    url_filter.Rule("block", "net", "/"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.9, duplicate group and keep flag."""
    return embedding_dedup.find_near_duplicate_vectors(
        tables.read_embeddings(spark, data_dir)
    )


def _select_predictions(scored: DataFrame) -> DataFrame:
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, training without the held-out labels."""
    documents = tables.read_documents(spark, data_dir)
    labels = get_training_labels(tables.read_labels(spark, data_dir), "toxic")
    model = toxicity.fit_toxicity(documents, labels)
    return _select_predictions(toxicity.score_toxicity(documents, model))


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id among its near duplicates."""
    groups = simhash.find_near_duplicates(tables.read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with benchmark items and a digest of the matched item ids."""
    documents = tables.read_documents(spark, data_dir)
    contamination = decontamination.find_contamination(
        documents, tables.read_benchmark(spark, data_dir)
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS ARRAY<STRING>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the training mix, ordered by first appearance."""
    documents = tables.read_documents(spark, data_dir)
    placements = mixing.place_documents(
        documents, mixing.assign_schedules_round_robin(documents, CURRICULUM)
    )
    first_position = F.get("positions", 0).alias("first_position")
    report = placements.select(
        "doc_id", "size", "source_size", "target", "taken", "source", first_position
    )
    return report.orderBy(F.asc_nulls_last("first_position"), "doc_id")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, training without the held-out labels."""
    documents = tables.read_documents(spark, data_dir)
    labels = get_training_labels(tables.read_labels(spark, data_dir), "quality")
    return _select_predictions(
        quality.score_quality(documents, quality.fit_quality(documents, labels))
    )


def backoff_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram backoff model."""
    return backoff.compute_backoff_scores(tables.read_documents(spark, data_dir))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans, with counts and a digest of rule-based findings."""
    documents = tables.read_documents(spark, data_dir)
    scanned = secret_scan.scan_secrets(documents, secret_scan.fit_formats(documents))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(span_strings, ",")

    kinds = secret_scan.RULE_KINDS
    return scanned.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether each page is allowed using ``URL_RULES``, falling back to host reputation.

    Pages are joined to labels on the document id at the end of the URL path. A page counts against
    its host if that document is low quality or toxic.
    """
    pages = tables.read_pages(spark, data_dir).select("page_id", "url")
    doc_id = F.regexp_extract(url_filter.url_path(), r"/(\d+)(\.html|/)?$", 1).try_cast(
        "long"
    )
    url_doc_ids = pages.select("url", doc_id.alias("doc_id"))
    labelled = url_doc_ids.join(tables.read_labels(spark, data_dir), "doc_id")
    outcomes = labelled.selectExpr("url", "quality = 0 OR toxic = 1 AS bad")
    classified = url_filter.classify_urls(
        pages, url_filter.compute_host_reputation(pages, outcomes), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "bad_rate", "bad_rate_floor"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each crawled page."""
    extracted = html_extraction.extract_text(tables.read_pages(spark, data_dir))
    return extracted.select("page_id", "url", "text", "n_chars")
