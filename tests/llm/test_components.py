"""Tests for tiling and connected components, used by both kinds of near-duplicate search."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from stakewatch.llm import components
from stakewatch.llm.tiles import TILE_KEYS, partition_into_tiles, rebatch_by_key
from tests.llm.corpora import brute_force_components, make_df

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")


def test_skewed_bucket_splits_into_small_tiles_covering_each_pair_once(spark):
    df = spark.range(300).selectExpr(
        "id AS node", "if(id < 100, 0, id div 2) AS bucket"
    )
    pair_counts = Counter()
    for (_, low, high), tile in (
        partition_into_tiles(df, block_rows=10).toPandas().groupby(list(TILE_KEYS))
    ):
        assert len(tile) <= 40
        members = sorted(zip(tile.node, tile.block))
        pair_counts.update(
            (a, b)
            for (a, x), (b, y) in combinations(members, 2)
            if {x, y} == {low, high}
        )
    assert pair_counts == Counter(
        [*combinations(range(100), 2), *((n, n + 1) for n in range(100, 300, 2))]
    )


def test_rebatch_keeps_equal_keys_together_across_batch_boundaries():
    keys = ([1, 2], [2], [], [2, 3])
    batches = [
        pa.record_batch({"k": pa.array(batch_keys, pa.int64())}) for batch_keys in keys
    ]
    assert [batch["k"].to_pylist() for batch in rebatch_by_key(batches, ["k"])] == [
        [1],
        [2, 2, 2],
        [3],
    ]


def test_union_find_preserves_components_across_buffer_compaction(monkeypatch):
    monkeypatch.setattr(components, "_BUFFERED_EDGES", 16)
    edges = np.random.default_rng(2).integers(-200, 200, (30, 2, 10))
    union_find = components.UnionFind()
    for left, right in edges:
        union_find.link(left, right)
    groups = brute_force_components(
        range(-200, 200), zip(edges[:, 0].flat, edges[:, 1].flat)
    )
    assert dict(union_find.stars().T) == {
        n: min(g) for n, g in groups.items() if min(g) < n
    }


def test_finds_component_roots_of_long_chain_and_large_star(spark):
    chain = random.Random(1).sample(range(-100, 100), 200)
    edges = [
        *pairwise(chain),
        *((5000, n) for n in range(1000, 2000)),
        (300, 301),
        (300, 301),
    ]
    edges_df = make_df(
        spark, [(max(edge), min(edge)) for edge in edges], components.EDGE_SCHEMA
    )
    assert dict(components.find_component_roots(edges_df).collect()) == {
        **dict.fromkeys(range(-99, 100), -100),
        **dict.fromkeys([*range(1001, 2000), 5000], 1000),
        301: 300,
    }
