"""Near-duplicate detection using SimHash, with Golay-code fuzzy hashing for candidate generation.

Each fingerprint is split into three segments. If two fingerprints differ in only a few bits, at
least one segment differs by at most one bit, and such segments share a Golay key. Fingerprints are
bucketed by these keys and verified by Hamming distance, so there are no missed or false matches.
"""

from collections.abc import Iterable, Iterator
from itertools import islice, product, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stakewatch.llm import golay
from stakewatch.llm.components import EDGE_SCHEMA, UnionFind, find_component_roots
from stakewatch.llm.rows import row_key, unique_column_name
from stakewatch.llm.tiles import (
    TILE_KEYS,
    find_run_starts,
    partition_into_tiles,
    rebatch_by_key,
)
from stakewatch.llm.words import extend_hashes
from stakewatch.operators.joins import lookup_join
from stakewatch.operators.lineage import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BLOCK_ROWS = 1024
_SEED = 42
_SEGMENTS = 3
_SHINGLE_BATCH_SIZE = 2**15

# Number of differing bits a key tolerates in each segment, or None if the segment is excluded.
Layout = tuple[int | None, ...]


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit SimHash by strict bitwise majority of the shingles' XXH64 hashes.

    Word splitting and lowercasing are ASCII-only. A text with fewer than ``shingle_words`` words
    is a single shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)), signed=True)


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute :func:`simhash` for a text column, treating null as empty."""

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            (simhash(text.as_py() or b"", shingle_words) for text in texts), pa.int64()
        )

    return simhash_udf(text.cast("binary"))


def key_layouts(max_distance: int) -> list[Layout]:
    """Return layouts covering every distribution of up to ``max_distance`` differing bits.

    Each layout uses the two segments with the fewest differences, excluding any segment that
    differs by more than one bit.
    """
    if not 0 <= max_distance < 2 * _SEGMENTS:
        raise ValueError(f"max_distance must be between 0 and {2 * _SEGMENTS - 1}.")
    candidates = set()
    for errors in product(range(max_distance + 1), repeat=_SEGMENTS):
        if sum(errors) <= max_distance:
            worst_segment = max(reversed(range(_SEGMENTS)), key=errors.__getitem__)
            candidates.add(
                tuple(
                    None if i == worst_segment or n > 1 else n
                    for i, n in enumerate(errors)
                )
            )

    def subsumes(general: Layout, specific: Layout) -> bool:
        return all(
            a is None or (b is not None and a >= b) for a, b in zip(general, specific)
        )

    maximal_layouts = (
        x
        for x in candidates
        if not any(subsumes(other, x) for other in candidates - {x})
    )
    return sorted(maximal_layouts, key=str)


def bucket_keys(
    fingerprints: np.ndarray, layout: Layout
) -> tuple[np.ndarray, np.ndarray]:
    """Return aligned fingerprint and bucket key arrays for ``layout``, with one entry per key."""
    keys = np.zeros(len(fingerprints), np.uint64)
    for segment, tolerance in enumerate(layout):
        if tolerance is None:
            continue
        bits = fingerprints.view(np.uint64) >> (segment * golay.BITS) & (
            2**golay.BITS - 1
        )
        segment_keys = bits.view(np.int64)
        if tolerance:
            row_indices, segment_keys = golay.fuzzy_keys(segment_keys)
            fingerprints = fingerprints[row_indices]
            keys = keys[row_indices]
        keys = extend_hashes(
            keys, (segment_keys << 3 | segment << 1 | tolerance).view(np.uint64)
        )
    return fingerprints, keys.view(np.int64)


def _find_edges(
    distinct_fingerprints: DataFrame, max_distance: int, block_rows: int
) -> DataFrame:
    """Return edges with the same connected components as the full near-duplicate graph."""
    layouts = key_layouts(max_distance)

    def assign_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for layout in layouts:
                columns = bucket_keys(batch["node"].to_numpy(), layout)
                yield pa.record_batch(list(columns), names=["node", "bucket"])

    def verify_candidates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Most tiles are tiny, so vectorize across tiles by comparing rows at increasing offsets.
        for tiles in rebatch_by_key(batches, TILE_KEYS):
            nodes = tiles["node"].to_numpy()
            bounds = np.append(find_run_starts(tiles, TILE_KEYS), len(nodes))
            tile_end = np.repeat(bounds[1:], np.diff(bounds))
            union_find = UnionFind()
            indices = np.arange(len(nodes))
            offset = 1
            while len(indices := indices[indices + offset < tile_end[indices]]):
                left = nodes[indices]
                right = nodes[indices + offset]
                is_match = (
                    np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
                )
                union_find.link(left[is_match], right[is_match])
                offset += 1
            yield union_find.batch()

    bucketed = distinct_fingerprints.select("node").mapInArrow(
        assign_buckets, "node BIGINT, bucket BIGINT"
    )
    return partition_into_tiles(bucketed, block_rows).mapInArrow(
        verify_candidates, EDGE_SCHEMA
    )


def _group_fingerprints(
    fingerprints: DataFrame, rank: Column, max_distance: int, block_rows: int
) -> DataFrame:
    """Return distinct fingerprints (``node``) with component ``root`` and min rank (``least``)."""
    by_fingerprint = fingerprints.groupBy(F.col("fingerprint").alias("node"))
    distinct_fingerprints = materialize(by_fingerprint.agg(F.min(rank).alias("least")))
    roots = find_component_roots(
        _find_edges(distinct_fingerprints, max_distance, block_rows)
    )
    return lookup_join(distinct_fingerprints, roots, ["node"]).withColumn(
        "root", F.coalesce("root", "node")
    )


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each row's ``doc_id, fingerprint`` and ``component_id`` (its component's lowest id).

    Fingerprints are connected if they differ in at most ``max_distance`` bits. They are
    deduplicated before the search, and skewed buckets are compared in tiles of ``block_rows``.

    Null and empty texts have fingerprint 0 and are matched normally. Long texts are not truncated.
    Duplicate rows are preserved, and rows that share an id are matched by their own text. Rows with
    a null id join components as usual, but ``component_id`` is null only if every id in the
    component is null. Empty input returns no rows. Other columns are ignored.
    """
    fingerprint_expr = fingerprint(F.col("text"), shingle_words).alias("fingerprint")
    fingerprints = materialize(documents.select("doc_id", fingerprint_expr))
    components = _group_fingerprints(
        fingerprints, F.col("doc_id"), max_distance, block_rows
    )
    component_ids = components.groupBy("root").agg(F.min("least").alias("component_id"))
    lookup = lookup_join(components, component_ids, ["root"]).selectExpr(
        "node AS fingerprint", "component_id"
    )
    return lookup_join(fingerprints, lookup, ["fingerprint"])


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Keep only the lowest-id row, unchanged, from each :func:`find_near_duplicates` component.

    Null ids sort last. Ties are broken by a hash of the text and then by the remaining columns, so
    the result is deterministic.
    """
    fingerprint_expr = fingerprint(F.col("text"), shingle_words).alias("fingerprint")
    fingerprints = documents.select("doc_id", row_key().alias("key"), fingerprint_expr)
    rank = F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "key")
    key_col, order_col = (
        unique_column_name(prefix, documents.columns) for prefix in ("key", "place")
    )
    components = _group_fingerprints(fingerprints, rank, max_distance, block_rows)
    canonical_keys = materialize(
        components.groupBy("root")
        .agg(F.min("least")["key"].alias(key_col))
        .drop("root")
    )

    tiebreaker = F.to_json(F.struct("*").dropFields("text"))
    deduplicated = (
        documents.withColumns({key_col: row_key(), order_col: tiebreaker})
        .withColumn(
            order_col,
            F.row_number().over(Window.partitionBy(key_col).orderBy(order_col)),
        )
        .filter(F.col(order_col) == 1)
    )
    return deduplicated.join(canonical_keys, key_col, "left_semi").drop(
        key_col, order_col
    )
