"""Holdout splitting and sampling of labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakewatch.llm.rows import text_or_empty

FOLDS = 5


def held_out() -> Column:
    """Return whether a document is in the 20% evaluation holdout. Null ids are never held out."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % FOLDS).eqNullSafe(0)


def get_training_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Select ``doc_id`` and ``label_col`` as ``label``, excluding held-out documents."""
    return labels.filter(~held_out()).select("doc_id", F.col(label_col).alias("label"))


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return ``doc_id, label, text`` for up to ``max_rows`` labelled documents, sampled by hash.

    Labels other than 0 and 1 are ignored. Rows are deduplicated by id, keeping the maximum label
    and text. Only the sampled ids are broadcast, which avoids shuffling the corpus text.
    """
    sampled_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    texts = documents.select("doc_id", text_or_empty().alias("text"))
    examples = texts.join(F.broadcast(sampled_labels), "doc_id")
    return examples.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
