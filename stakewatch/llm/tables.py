"""Readers for a corpus directory that stores each input table as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus documents: ``doc_id, text, lang, source, n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the binary (0 or 1) labels for a subset of documents: ``doc_id, quality, toxic``."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embedding vectors: ``vec_id, embedding``."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must be excluded from training data: ``item_id, text``."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crawled web pages: ``page_id, url, html``."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")
