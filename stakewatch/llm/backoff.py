"""Score documents with a corpus-wide stupid-backoff n-gram model (Brants et al., 2007).

The model is fully distributed. It is a count table, partitioned into *shards* by n-gram hash, and
scoring is a join against that table:

1. Documents are hash-partitioned into *blocks*. Each block explodes and pre-aggregates its n-grams
   before the shuffle, so even the most frequent n-gram produces only one entry per block.
2. Each shard sums the partial counts into its partition of the count table, and joins every
   block's n-grams against that partition.
3. The totals are shuffled back to their block, which applies backoff to each word and sums the
   scores per document.

One row per n-gram would make the shuffles many times larger than the text, so the n-grams for each
(block, shard) pair are packed into a single row.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakewatch.llm import varints
from stakewatch.llm.words import extend_hashes, hash_words, split_words

ORDER = 3
BACKOFF_FACTOR = 0.4
BLOCK_BYTES = 6 * 2**20
# Hash bits in an n-gram key. With 10^12 n-grams, one in 70,000 collides and shares its count.
KEY_BITS = 56
_PUNCTUATION = ".,;:!?\"'()"

_BLOCK_SCHEMA = "block INT, doc_id BIGINT, text BINARY, copies BIGINT"
_NGRAM_SCHEMA = "block INT, shard INT, keys BINARY, counts BINARY"
_TOTALS_SCHEMA = "block INT, shard INT, counts BINARY"
_SCORE_SCHEMA = "doc_id BIGINT, copies BIGINT, n_words BIGINT, n_backoffs BIGINT, log10_score DOUBLE"


def _estimate_num_blocks(documents: DataFrame, block_bytes: int) -> int:
    (total_bytes,) = documents.selectExpr(
        "sum(coalesce(octet_length(text), 0) + 16L)"
    ).first()
    return math.ceil((total_bytes or 1) / block_bytes)


def _partition_into_blocks(documents: DataFrame, num_blocks: int) -> DataFrame:
    """Hash-partition documents, compressing text and collapsing duplicate rows into counts."""

    def compress_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=1).compress
        for batch in filter(len, batches):
            row_counts = Counter(zip(*(column.to_pylist() for column in batch.columns)))
            block_ids, doc_ids, texts = zip(*row_counts)
            columns = [
                block_ids,
                doc_ids,
                list(map(compress, texts)),
                list(row_counts.values()),
            ]
            yield pa.record_batch(
                columns, batch.schema.append(pa.field("copies", pa.int64()))
            )

    bucketed = documents.selectExpr(
        f"pmod(hash(doc_id, text), {num_blocks}) AS block",
        "bigint(doc_id) AS doc_id",
        "binary(coalesce(text, '')) AS text",
    )
    return bucketed.mapInArrow(compress_batches, _BLOCK_SCHEMA).repartition("block")


def _iter_ngrams(
    block: pa.Table, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the n-grams' end-position mask, keys and row indices for n from 0 to ``order``.

    The empty n-gram ends at every word, so its count is the number of words in the corpus.
    """
    decompress = zstandard.ZstdDecompressor().decompress
    words = split_words(
        pa.array(map(decompress, block["text"].to_pylist()), pa.large_string())
    )
    vocabulary = pc.utf8_trim(pc.utf8_lower(words.vocabulary), _PUNCTUATION)
    word_hashes = hash_words(vocabulary)[words.entry]
    row_indices = words.row.astype(np.int32)
    hashes = np.zeros(len(row_indices), np.uint64)
    end_mask = np.ones(len(row_indices), bool)
    for length in range(order + 1):
        if length:
            hashes = extend_hashes(np.roll(hashes, 1), word_hashes)
        if length > 1:
            end_mask = np.roll(end_mask, 1) & (np.diff(row_indices, prepend=-1) == 0)
        yield end_mask, hashes[end_mask] >> (64 - KEY_BITS), row_indices[end_mask]


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def _run_lengths(starts: np.ndarray, total_length: int) -> np.ndarray:
    return np.diff(starts, append=total_length)


def _count_block(block: pa.Table, order: int, num_shards: int) -> pa.Table:
    """Count a block's n-grams, returning one row per shard with sorted, delta-encoded keys."""
    extra_copies = block["copies"].to_numpy() - 1
    ngrams_by_order = [(keys, rows) for _, keys, rows in _iter_ngrams(block, order)]
    unique_keys, counts = np.unique(
        np.concatenate([keys for keys, _ in ngrams_by_order]), return_counts=True
    )
    for keys, rows in ngrams_by_order if extra_copies.any() else ():
        is_duplicate = extra_copies[rows] > 0
        np.add.at(
            counts,
            np.searchsorted(unique_keys, keys[is_duplicate]),
            extra_copies[rows[is_duplicate]],
        )

    shard_ids = (unique_keys // (2**KEY_BITS // num_shards + 1)).astype(np.int32)
    starts = np.flatnonzero(_run_start_mask(shard_ids))
    deltas = np.diff(unique_keys, prepend=np.uint64(0))
    deltas[starts] = unique_keys[starts]
    return pa.table(
        {
            "block": pa.repeat(block["block"][0], len(starts)),
            "shard": shard_ids[starts],
            "keys": varints.pack(deltas, starts),
            "counts": varints.pack(counts, starts),
        }
    )


def _join_shard(shard: pa.Table) -> pa.Table:
    """Sum counts by key over the ``counted`` rows and join the totals to the ``scored`` rows."""
    keys, starts = varints.unpack(shard["keys"])
    lengths = _run_lengths(starts, len(keys))
    keys[starts[1:]] -= np.add.reduceat(keys, starts)[:-1]
    np.cumsum(keys, out=keys)
    counts, _ = varints.unpack(shard["counts"])
    counts *= np.repeat(shard["counted"].to_numpy(), lengths)

    sort_indices = np.argsort(keys)
    key_starts = np.flatnonzero(_run_start_mask(keys[sort_indices]))
    totals = np.add.reduceat(counts[sort_indices], key_starts)
    counts[sort_indices] = np.repeat(totals, _run_lengths(key_starts, len(keys)))
    joined = shard.select(["block", "shard"]).append_column(
        "counts", varints.pack(counts, starts)
    )
    return joined.filter(shard["scored"])


def _score_block(
    block: pa.Table,
    block_totals: pa.Table,
    order: int,
    backoff_factor: float,
    leave_one_out: bool,
) -> pa.Table:
    """Sum word scores per document, given the block's n-gram totals in ascending key order."""
    ngrams_by_order = list(_iter_ngrams(block, order))
    unique_keys = np.sort(np.concatenate([keys for _, keys, _ in ngrams_by_order]))
    unique_keys = unique_keys[_run_start_mask(unique_keys)]
    totals, _ = varints.unpack(block_totals.sort_by("shard")["counts"])

    def lookup_counts(
        end_mask: np.ndarray, keys: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        sort_indices = np.argsort(keys, kind="stable")
        keys = keys[sort_indices]
        matched_counts = totals[np.searchsorted(unique_keys, keys)].astype(np.float64)
        if leave_one_out:
            in_doc_counts = _run_lengths(
                np.flatnonzero(
                    _run_start_mask(keys) | _run_start_mask(rows[sort_indices])
                ),
                len(keys),
            )
            matched_counts -= np.repeat(in_doc_counts, in_doc_counts)
        counts = np.zeros(len(end_mask))
        counts[np.flatnonzero(end_mask)[sort_indices]] = matched_counts
        return counts

    row_indices = ngrams_by_order[0][2]
    context_counts = lookup_counts(*ngrams_by_order[0])
    frequency = 1 / np.maximum(context_counts, 1)
    backoffs = np.zeros(len(row_indices))
    for ngrams in ngrams_by_order[1:]:
        counts = lookup_counts(*ngrams)
        np.divide(
            counts,
            context_counts,
            out=frequency,
            where=(counts > 0) & (context_counts > 0),
        )
        backoffs = np.where(counts > 0, 0, backoffs + ngrams[0])
        context_counts = np.roll(counts, 1)

    def sum_by_document(values: np.ndarray | None, dtype: type) -> np.ndarray:
        return np.bincount(row_indices, values, len(block)).astype(dtype)

    return pa.table(
        {
            "doc_id": block["doc_id"],
            "copies": block["copies"],
            "n_words": sum_by_document(None, np.int64),
            "n_backoffs": sum_by_document(backoffs, np.int64),
            "log10_score": sum_by_document(
                np.log10(frequency) + backoffs * np.log10(backoff_factor), float
            ),
        }
    )


def compute_backoff_scores(
    documents: DataFrame,
    corpus: DataFrame | None = None,
    order: int = ORDER,
    backoff_factor: float = BACKOFF_FACTOR,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id, n_words, n_backoffs, log10_score`` and ``perplexity`` for each input row.

    Words are split on ASCII whitespace, lowercased and stripped of surrounding punctuation. A
    word's score is the relative frequency of the longest observed n-gram ending at that word,
    multiplied by ``backoff_factor`` for each longer, unseen n-gram. An out-of-vocabulary word backs
    off once more, to 1 / total word count. Counts come from the full ``corpus``. If it is omitted,
    scoring is leave-one-out, so a document's own n-grams cannot inflate its score.

    Null and empty texts have no words, a score of 0 and a null perplexity. Long texts are not
    truncated, and a task holds about ``block_bytes`` of text at a time. Duplicate rows count as
    separate documents and each produces an output row. IDs may be null or non-unique. Empty input
    returns no rows. Other columns are ignored.
    """
    num_shards = _estimate_num_blocks(documents, block_bytes)
    blocks = _partition_into_blocks(documents, num_shards)
    num_corpus_blocks = (
        0 if corpus is None else _estimate_num_blocks(corpus, block_bytes)
    )
    num_shards += num_corpus_blocks

    def ngrams_of(source: DataFrame, counted: bool, scored: bool) -> DataFrame:
        counts = source.groupBy("block").applyInArrow(
            lambda block: _count_block(block, order, num_shards), _NGRAM_SCHEMA
        )
        return counts.withColumns({"counted": F.lit(counted), "scored": F.lit(scored)})

    leave_one_out = corpus is None
    ngrams = ngrams_of(blocks, counted=leave_one_out, scored=True)
    if corpus is not None:
        corpus_ngrams = ngrams_of(
            _partition_into_blocks(corpus, num_corpus_blocks),
            counted=True,
            scored=False,
        )
        ngrams = ngrams.union(corpus_ngrams)
    totals = ngrams.groupBy("shard").applyInArrow(_join_shard, _TOTALS_SCHEMA)
    scores = (
        blocks.groupBy("block")
        .cogroup(totals.groupBy("block"))
        .applyInArrow(
            lambda block, block_totals: _score_block(
                block, block_totals, order, backoff_factor, leave_one_out
            ),
            _SCORE_SCHEMA,
        )
    )
    return (
        scores.withColumn("copies", F.explode(F.sequence(F.lit(1), "copies")))
        .drop("copies")
        .withColumn("perplexity", F.expr("pow(10, -try_divide(log10_score, n_words))"))
    )
