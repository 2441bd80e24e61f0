"""Pipeline stages that turn a corpus into a training sequence.

Each stage takes the Spark session, the previous stage's output, and the corpus directory for side
inputs. All stages except the last preserve their input columns, regardless of name. Empty input
returns no rows, texts are never truncated, and any column may be null.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakewatch.llm import (
    decontamination,
    mixing,
    secret_scan,
    simhash,
    tables,
    toxicity,
)
from stakewatch.llm.labelling import get_training_labels
from stakewatch.llm.queries import CURRICULUM
from stakewatch.llm.rows import unique_column_name


def remove_toxic(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Fit a toxicity model on the labels in ``data_dir`` and drop documents scoring 0.5 or more.

    Scores depend only on the text, so duplicate rows are kept or dropped together. Null and empty
    texts score the same as any text with no toxic terms.
    """
    labels = get_training_labels(tables.read_labels(spark, data_dir), "toxic")
    return toxicity.drop_toxic(documents, toxicity.fit_toxicity(documents, labels))


def remove_near_duplicates(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the row with the lowest id (nulls last) from each group of near-duplicates.

    At most one copy of a duplicate row is kept, and rows that only share an id are matched by their
    own text. All texts with no words, including nulls, form one group.
    """
    return simhash.drop_near_duplicates(documents)


def remove_contaminated(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents in which benchmark passages make up at least 5% of the text.

    Null and empty texts are kept. Duplicate rows are kept or dropped together, and rows with a null
    or shared id are evaluated on their own text.
    """
    return decontamination.drop_contaminated(
        documents, tables.read_benchmark(spark, data_dir)
    )


def redact_secrets(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars`` for the modified texts.

    All rows are kept, including duplicates. Texts with no findings, including null and empty ones,
    keep their original ``n_chars`` even if it is null or incorrect.
    """
    formats = secret_scan.fit_formats(documents)
    if "n_chars" not in documents.columns:
        return secret_scan.redact_secrets(documents, formats)
    original_hash_col = unique_column_name("before", documents.columns)
    redacted = secret_scan.redact_secrets(
        documents.withColumn(original_hash_col, F.xxhash64("text")), formats
    )
    length = F.length("text").cast(documents.schema["n_chars"].dataType)
    n_chars = F.when(
        F.col(original_hash_col) == F.xxhash64("text"), F.col("n_chars")
    ).otherwise(length)
    return redacted.withColumn("n_chars", n_chars).drop(original_hash_col)


def mix_sources(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Resample and order documents according to the curriculum, adding ``epoch`` and ``position``.

    Existing columns with those names are overwritten. Null is treated as its own source, and texts
    with no words are never sampled. Duplicate rows share positions, and other ties are broken by
    source and id.
    """
    return mixing.build_training_sequence(
        documents, mixing.assign_schedules_round_robin(documents, CURRICULUM)
    )
