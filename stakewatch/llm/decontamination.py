"""Finding and removing benchmark passages in training documents, with built-in functions only.

The hashes of the benchmark's word windows form a set. Every window of every document is probed
against it, and the few hits are verified by their words, so a hash collision changes nothing.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakewatch.llm.rows import (
    ascii_lower,
    left_join_results,
    row_key,
    text_or_empty,
    unique_column_name,
)
from stakewatch.operators.joins import BROADCAST_BYTES
from stakewatch.operators.lineage import materialize

WINDOW_WORDS = 13
# A document is contaminated once one of so many of its words is hit.
CONTAMINATION_DENOMINATOR = 20

# Words are made of ASCII letters and digits, and of all characters outside ASCII. The others are
# listed one by one, which the JVM matches by one table lookup instead of a test for each range.
_SEPARATORS = "".join(
    rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"[^{_SEPARATORS}]+"
_SEPARATOR_PATTERN = f"[{_SEPARATORS}]*"
# A slot of the folded hash set is its number and 64 bits, of which each hash sets three.
_SLOT_BYTES = 16
_BLOOM_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(hash >> {shift} & 63))" for shift in (46, 52, 58)
)


def _extract_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _tokenize() -> Column:
    return _extract_matches(ascii_lower(text_or_empty()), _WORD_PATTERN).alias("words")


def _explode_windows(worded: DataFrame, widths: Column) -> DataFrame:
    """One row for each run of ``widths`` consecutive words, with its hash and its text."""
    starts = (
        "CASE WHEN width BETWEEN 1 AND n_words THEN sequence(0, n_words - width) END"
    )
    return (
        worded.selectExpr(
            "*",
            "size(words) AS n_words",
            "transform(words, word -> xxhash64(word)) AS hashes",
        )
        .withColumn("width", F.explode(widths))
        .withColumn("start", F.explode(F.expr(starts)))
        .withColumn("hash", F.expr("xxhash64(slice(hashes, start + 1, width))"))
        .withColumn("passage", F.expr("concat_ws(' ', slice(words, start + 1, width))"))
        .drop("words", "hashes")
    )


def _broadcast_if_small(frame: DataFrame, size: int) -> DataFrame:
    return F.broadcast(frame) if size <= BROADCAST_BYTES else frame


def _prefilter_windows(
    windows: DataFrame, hashes: DataFrame, hash_bytes: int
) -> DataFrame:
    """All ``windows`` whose hash is one of ``hashes``, and few others, without a shuffle.

    A set that is too large to broadcast is folded into a blocked Bloom filter that is not.
    """
    if hash_bytes <= BROADCAST_BYTES:
        return windows.join(F.broadcast(hashes), "hash", "left_semi")
    if BROADCAST_BYTES < _SLOT_BYTES:
        return windows
    slot = F.pmod("hash", BROADCAST_BYTES // _SLOT_BYTES)
    bits = F.expr(_BLOOM_MASK_SQL)
    folded = hashes.groupBy(slot.alias("slot")).agg(F.bit_or(bits).alias("bits"))
    present = (slot == F.col("slot")) & (bits.bitwiseAND(F.col("bits")) == bits)
    return windows.join(F.broadcast(folded), present, "left_semi")


def _find_benchmark_hits(
    documents: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    """``key, n_words, n_hit, spans, item_ids`` of each document in which a window occurs."""
    items = benchmark.select("item_id", _tokenize())
    passages = materialize(
        _explode_windows(items, F.array(F.least("n_words", F.lit(window_words))))
        .groupBy("hash", "passage", "width")
        .agg(F.collect_set("item_id").alias("item_ids"))
    )
    widths, hash_bytes, passage_bytes = passages.selectExpr(
        "sort_array(collect_set(width))",
        "8 * count(*)",
        "coalesce(sum(octet_length(passage) + 8 * size(item_ids)), 0)",
    ).first()
    wording = _broadcast_if_small(passages.select("passage", "item_ids"), passage_bytes)

    worded = documents.select(row_key().alias("key"), _tokenize())
    windows = _explode_windows(worded, F.lit(widths or [window_words]))
    verified = _prefilter_windows(windows, passages.select("hash"), hash_bytes).join(
        wording, "passage"
    )
    gathered = verified.groupBy("key", "n_words").agg(
        _collect_array_union(F.expr("sequence(start, start + width - 1)")).alias("hit"),
        _collect_array_union(F.col("item_ids")).alias("item_ids"),
    )
    return gathered.selectExpr(
        "key",
        "n_words",
        "CAST(size(hit) AS BIGINT) AS n_hit",
        """zip_with(
            filter(hit, (word, i) -> NOT (get(hit, i - 1) <=> word - 1)),
            filter(hit, (word, i) -> NOT (get(hit, i + 1) <=> word + 1)),
            (first, last) -> named_struct('start', first, 'end', last + 1)) AS spans""",
        "item_ids",
    )


def _collect_array_union(arrays: Column) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set(arrays))))


def _is_contaminated(one_in: int) -> Column:
    return (F.col("n_hit") > 0) & (one_in * F.col("n_hit") >= F.col("n_words"))


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    one_in: int = CONTAMINATION_DENOMINATOR,
) -> DataFrame:
    """Add ``n_words, n_hit, spans, item_ids`` and ``contaminated`` to every row.

    A window is ``window_words`` consecutive words of a benchmark item, or all words of a shorter
    one; ASCII case and punctuation do not matter. A word inside any occurrence of a window is hit.
    ``spans`` are the runs of hit words, numbered from 0 with the end excluded.

    Null and empty texts have no words, as documents or as items. Texts of any length are scanned
    whole. Repeated rows each get the same result, and rows with a null or shared id are judged by
    their own text. An item without an id hits words but is not listed. With an empty benchmark all
    documents are clean, and no documents give no rows. A document with exactly one hit in
    ``one_in`` words is contaminated. Columns with one of the added names are replaced, and all
    others pass through.

    The hash set is broadcast up to 32 MB, which is four million windows. A larger one is folded
    into that size, and only the windows that pass it are shuffled to be verified.
    """
    hits = materialize(
        _find_benchmark_hits(documents, benchmark, window_words).drop("n_words")
    )
    n_words = F.regexp_count(text_or_empty(), F.lit(_WORD_PATTERN)).cast("long")
    found = left_join_results(documents.withColumn("n_words", n_words), row_key(), hits)
    nothing = {"n_hit": F.lit(0), "spans": F.array(), "item_ids": F.array()}
    filled = found.withColumns(
        {name: F.coalesce(name, value) for name, value in nothing.items()}
    )
    return filled.withColumn("contaminated", _is_contaminated(one_in))


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    one_in: int = CONTAMINATION_DENOMINATOR,
) -> DataFrame:
    """The rows that :func:`find_contamination` does not call contaminated, unchanged."""
    key = unique_column_name("key", documents.columns)
    rejected = _find_benchmark_hits(documents, benchmark, window_words).filter(
        _is_contaminated(one_in)
    )
    keys = materialize(rejected.select(F.col("key").alias(key)))
    return documents.join(keys, row_key() == F.col(key), "left_anti")


def remove_passages(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Keep every row, but cut each hit word, and the punctuation after it, out of its ``text``."""
    name = unique_column_name("spans", documents.columns)
    hits = _find_benchmark_hits(documents, benchmark, window_words).select(
        "key", F.col("spans").alias(name)
    )
    spans, text = F.col(name), F.col("text")

    def outside_spans(pieces: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.size(pieces))
        kept = F.zip_with(
            starts, ends, lambda start, end: F.slice(pieces, start + 1, end - start)
        )
        return F.array_join(F.flatten(kept), "")

    # Passing the pieces through a one-element array splits the text once, and not once per span.
    rest = F.transform(
        F.array(_extract_matches(text, _WORD_PATTERN + _SEPARATOR_PATTERN)),
        outside_spans,
    )[0]
    cleaned = F.concat(F.regexp_extract(text, f"^{_SEPARATOR_PATTERN}", 0), rest)
    located = left_join_results(documents, row_key(), materialize(hits))
    return located.withColumn(
        "text", F.when(spans.isNull(), text).otherwise(cleaned)
    ).drop(name)
