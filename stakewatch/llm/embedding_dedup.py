"""Find near-duplicate embeddings by cosine similarity within spherical k-means cells.

Neighbouring cells are grouped into buckets. Each vector is assigned to the bucket of its nearest
cell, and probes every later bucket that an angular bound cannot rule out. Every matching pair is
therefore compared exactly once, in double precision. Tasks emit per-vector link counts and a
spanning forest rather than the pairs themselves. The core of each dense cluster
(:mod:`stakewatch.llm.crowds`) is also a bucket. Its members are guaranteed to match each other, so
their links are counted without comparing them.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakewatch.llm.cells import MAX_CENTROIDS, Buckets, fit_buckets, l2_normalize
from stakewatch.llm.components import UnionFind, find_component_roots
from stakewatch.llm.crowds import DenseClusters, find_dense_clusters
from stakewatch.llm.tiles import (
    TILE_KEYS,
    find_run_starts,
    partition_into_cross_family_tiles,
    rebatch_by_key,
)
from stakewatch.operators.joins import lookup_join
from stakewatch.operators.lineage import checkpoint, materialize

THRESHOLD = 0.9
CELL_ROWS = 256
BLOCK_ROWS = 2048
SAMPLE_VALUES = 2**21
_ASSIGNMENT_BATCH_ROWS = 256
# Minimum number of sampled members needed to estimate a dense cluster's centre.
_MIN_SAMPLED_POINTS = 8
_ASSIGNMENT_SCHEMA = "STRUCT<home BIGINT, visited ARRAY<BIGINT>, core BIGINT>"
# Families within a bucket: non-core members, core members and probes. Only the first self-joins.
_RESIDENT, _IN_CORE, _VISITOR = range(3)
# Probes are multiplied one block at a time, so several blocks can share one copy of the members.
_PROBE_BLOCKS = 8


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Convert vectors to rows of ``dim`` doubles, scaled by powers of two to avoid overflow."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), max(dim, lengths.max())))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix[:, :dim], -exponents)


def _assign_buckets(
    vectors: DataFrame,
    threshold: float,
    cell_rows: int,
    block_rows: int,
    sample_values: int,
    max_centroids: int,
) -> DataFrame:
    """Add each vector's ``home`` bucket, the buckets it probes (``visited``) and its ``core``."""
    count, dim = vectors.agg(F.count("*"), F.mode(F.size("embedding"), True)).first()
    if not count:
        return vectors.select(
            "*", F.inline(F.array().cast(f"ARRAY<{_ASSIGNMENT_SCHEMA}>"))
        )

    # Digests are uniformly distributed. Prefiltering on them keeps the per-task samples small.
    sample_rows = max(1, sample_values // dim)
    candidates = vectors.filter(
        F.col("digest.first") / 2.0**64 + 0.5 <= (2 * sample_rows + 50) / count
    )
    sample_table = (
        candidates.orderBy("digest").limit(sample_rows).select("embedding").toArrow()
    )
    sample = l2_normalize(_to_scaled_matrix(sample_table["embedding"], dim)).astype(
        np.float32
    )
    samples_per_cell = cell_rows * len(sample) / count
    clusters, reduced_sample = find_dense_clusters(
        sample, threshold, max(samples_per_cell, _MIN_SAMPLED_POINTS)
    )
    n_cells = min(math.ceil(count / cell_rows), max_centroids)
    fitted_buckets = fit_buckets(
        reduced_sample, n_cells, math.ceil(count / block_rows), threshold
    )
    model_state = tuple(fitted_buckets), tuple(clusters), clusters.families()
    model = vectors.sparkSession.sparkContext.broadcast(model_state)

    def assign_batch(embeddings: pa.Array) -> pa.Array:
        buckets = Buckets(*model.value[0])
        dense_clusters = DenseClusters(*model.value[1])
        families = model.value[2]
        lengths = pc.list_value_length(embeddings).to_numpy()
        has_model_dim = lengths == dim
        points = l2_normalize(_to_scaled_matrix(embeddings, dim))
        cores = dense_clusters.cores(points) * has_model_dim
        home, reachable = buckets.locate(points)
        n_buckets = reachable.shape[1]
        home = np.where(cores > 0, n_buckets + cores - 1, home)
        bucket_probes = reachable & (np.arange(n_buckets) > home[:, None])
        core_probes = dense_clusters.reached(points) & (
            families[1:] > families[cores, None]
        )
        probes = np.hstack([bucket_probes, core_probes]) & has_model_dim[:, None]
        offsets = np.insert(probes.sum(axis=1).cumsum(), 0, 0)
        probed_buckets = pa.ListArray.from_arrays(offsets, probes.nonzero()[1])
        # Cosine similarity needs equal dimensions, so every other dimension gets its own bucket.
        assignments = {
            "home": np.where(has_model_dim, home, -lengths),
            "visited": probed_buckets,
            "core": cores,
        }
        return pa.record_batch(assignments).to_struct_array()

    @F.arrow_udf(_ASSIGNMENT_SCHEMA)
    def assign_udf(embeddings: pa.Array) -> pa.Array:
        starts = range(0, len(embeddings), _ASSIGNMENT_BATCH_ROWS)
        return pa.concat_arrays(
            [
                assign_batch(embeddings.slice(start, _ASSIGNMENT_BATCH_ROWS))
                for start in starts
            ]
        )

    assigned = vectors.withColumn("place", assign_udf("embedding"))
    return materialize(assigned.select(*vectors.columns, "place.*"))


def _pack_vectors(assigned: pa.RecordBatch) -> pa.RecordBatch:
    """Pack a batch of vectors into one row per bucket and family to reduce shuffle cost."""
    probe_rows = pc.list_parent_indices(assigned["visited"]).to_numpy()
    rows = np.concatenate([np.arange(len(assigned)), probe_rows])
    buckets = np.concatenate([assigned["home"], pc.list_flatten(assigned["visited"])])
    families = np.full(len(rows), _VISITOR, np.int32)
    families[: len(assigned)] = np.where(
        assigned["core"].to_numpy() > 0, _IN_CORE, _RESIDENT
    )
    order = np.lexsort((families, buckets))
    rows = rows[order]
    buckets = buckets[order]
    families = families[order]

    starts = find_run_starts(
        pa.table({"bucket": buckets, "family": families}), ["bucket", "family"]
    )
    offsets = np.append(starts, len(rows))
    members = assigned.select(["node", "copies", "embedding"]).take(rows)
    return pa.record_batch(
        {
            "bucket": buckets[starts],
            "family": families[starts],
            "node": members["node"].take(starts),
            "load": np.diff(offsets)
            / np.where(families[starts] == _VISITOR, _PROBE_BLOCKS, 1),
            "members": pa.ListArray.from_arrays(offsets, members.to_struct_array()),
        }
    )


def _compare_tile(tile: pa.Table, threshold: float, block_rows: int) -> pa.RecordBatch:
    """Return ``node, parent, n_links`` for each vector with a match in a tile of packed rows."""
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    block_ids = (
        tile["block"]
        .to_numpy()
        .repeat(pc.list_value_length(tile["members"]).to_numpy())
    )
    members = pa.Table.from_struct_array(pc.list_flatten(tile["members"]))
    nodes = members["node"].to_numpy()
    copies = members["copies"].to_numpy()
    vectors = _to_scaled_matrix(members["embedding"], len(members["embedding"][0]))
    norms = np.linalg.norm(vectors, axis=1)
    low_rows = np.flatnonzero(block_ids == low)
    high_rows = np.flatnonzero(block_ids == high)

    n_links = np.zeros(len(nodes), np.int64)
    union_find = UnionFind()
    for start in range(0, len(high_rows), block_rows):
        left = low_rows
        right = high_rows[start : start + block_rows]
        cosines = vectors[left] @ vectors[right].T
        cosines /= np.outer(norms[left], norms[right])
        is_match = cosines >= threshold
        if low == high:
            is_match = np.triu(is_match, 1 - start)
        row_mask = is_match.any(axis=1)
        column_mask = is_match.any(axis=0)
        left = left[row_mask]
        right = right[column_mask]
        is_match = is_match[row_mask][:, column_mask]
        n_links[left] += is_match @ copies[right]
        n_links[right] += copies[left] @ is_match
        for row, row_matches in zip(left, is_match):
            union_find.link(
                np.full(row_matches.sum(), nodes[row]), nodes[right[row_matches]]
            )
    parent_by_node = dict(union_find.stars().T.tolist())
    linked = nodes[n_links > 0]
    parents = pa.array(map(parent_by_node.get, linked.tolist()), pa.int64())
    return pa.record_batch(
        {"node": linked, "parent": parents, "n_links": n_links[n_links > 0]}
    )


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = THRESHOLD,
    cell_rows: int = CELL_ROWS,
    block_rows: int = BLOCK_ROWS,
    sample_values: int = SAMPLE_VALUES,
    max_centroids: int = MAX_CENTROIDS,
) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for every input row.

    ``n_links`` counts all other vectors with a cosine similarity of at least ``threshold``.
    ``component_id`` is the smallest ID in the connected component, and ``kept`` marks the
    component's representative.

    The search is exact: the other parameters only affect cost. One cell is fitted per ``cell_rows``
    distinct vectors, up to ``max_centroids``, on a sample of at most ``sample_values`` scalars.
    Exact duplicates are merged first, the core of a dense cluster is processed in linear time, and
    buckets are compared in blocks of ``block_rows``. If vectors are spread uniformly over many
    dimensions, the angular bound prunes few buckets, and runtime and shuffle size grow
    quadratically with the number of vectors.

    A vector that is null, empty or zero, has a null or non-finite component, or has no ID matches
    nothing and is kept. Any dimension is supported, but only vectors of equal dimension are
    compared. The threshold is inclusive. Duplicate rows match each other and get the same result.
    Empty input returns no rows. Other columns are ignored.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be a cosine, from -1 to 1.")
    is_valid = """vec_id IS NOT NULL AND exists(embedding, x -> x != 0)
        AND forall(embedding, x -> abs(x) < double('infinity'))"""
    digest = (
        "named_struct('first', xxhash64(embedding), 'second', xxhash64(1, embedding))"
    )
    hashed = embeddings.selectExpr(
        "vec_id", "embedding", f"if({is_valid}, {digest}, NULL) AS digest"
    )
    distinct = materialize(
        hashed.filter("digest IS NOT NULL")
        .groupBy("digest", "embedding")
        .agg(F.min("vec_id").cast("long").alias("node"), F.count("*").alias("copies"))
    )

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = min(_ASSIGNMENT_BATCH_ROWS, block_rows)
        for batch in batches:
            for start in range(0, len(batch), step):
                yield _pack_vectors(batch.slice(start, step))

    def compare_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in rebatch_by_key(batches, TILE_KEYS):
            for start, stop in pairwise(
                [*find_run_starts(table, TILE_KEYS), len(table)]
            ):
                yield _compare_tile(table[start:stop], threshold, block_rows)

    assigned = _assign_buckets(
        distinct, threshold, cell_rows, block_rows, sample_values, max_centroids
    )
    member_schema = assigned.select("node", "copies", "embedding").schema.simpleString()
    packed_schema = f"bucket LONG, family INT, node LONG, load DOUBLE, members ARRAY<{member_schema}>"
    packed = assigned.drop("digest").mapInArrow(pack_batches, packed_schema)
    tiles = partition_into_cross_family_tiles(packed, block_rows, load="load")
    matches = checkpoint(
        tiles.mapInArrow(compare_tiles, "node LONG, parent LONG, n_links LONG")
    )

    # Safe to broadcast: there is at most one core per seed in the sample.
    core_aggs = F.min("node").alias("parent"), F.sum("copies").alias("core_rows")
    cores = F.broadcast(assigned.filter("core > 0").groupBy("core").agg(*core_aggs))
    nodes = assigned.select("digest", "node", "copies", "core").join(
        cores, "core", "left"
    )
    edges = matches.select("node", "parent").union(nodes.select("node", "parent"))
    roots = find_component_roots(edges.filter("parent < node"))
    degrees = matches.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components = (
        nodes.join(degrees, "node", "left")
        .join(roots, "node", "left")
        .selectExpr(
            "digest",
            "coalesce(n_links, 0) + coalesce(core_rows, copies) - 1 AS n_links",
            "coalesce(root, node) AS root",
        )
    )
    return lookup_join(
        hashed.select("vec_id", "digest"), components, ["digest"]
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(root, vec_id) AS component_id",
        "coalesce(root = vec_id, true) AS kept",
    )
