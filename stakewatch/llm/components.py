"""Distributed connected components for graphs of any size and topology.

Each task contracts its local edges into stars, where every node points to the smallest node it can
reach. A pointer-jumping join then redirects each edge to its grandparent. The two steps alternate
until every component is a single star, which takes a logarithmic number of iterations
(Kiveris et al., 2014).
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakewatch.llm.tiles import rebatch_by_key
from stakewatch.operators.joins import lookup_join
from stakewatch.operators.lineage import checkpoint

EDGE_SCHEMA = "node BIGINT, parent BIGINT"
_BUFFERED_EDGES = 2**19


class UnionFind:
    """Task-local union-find whose memory use scales with the number of nodes, not edges."""

    def __init__(self) -> None:
        self._edges = [np.empty((2, 0), np.int64)]
        self._room = _BUFFERED_EDGES

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union the nodes in ``left`` and ``right`` element-wise."""
        self._edges.append(np.stack([left, right]))
        self._room -= len(left)
        if self._room < 0:
            self._edges = [self.stars()]
            self._room = max(_BUFFERED_EDGES, self._edges[0].shape[1])

    def stars(self) -> np.ndarray:
        """Return a two-row array of non-root nodes and the smallest node in their components."""
        nodes, endpoints = np.unique(
            np.concatenate(self._edges, axis=1), return_inverse=True
        )
        endpoints = endpoints.reshape(2, -1)
        root = np.arange(len(nodes))
        while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
            np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(grandparent := root[root], root):
                root = grandparent
            endpoints = root[endpoints]
        has_parent = root != np.arange(len(nodes))
        return np.stack([nodes[has_parent], nodes[root[has_parent]]])

    def batch(self) -> pa.RecordBatch:
        """Return the star edges as a ``node, parent`` record batch."""
        return pa.record_batch(list(self.stars()), names=["node", "parent"])


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in rebatch_by_key(batches, ["node"]):
        union_find = UnionFind()
        union_find.link(edges["node"].to_numpy(), edges["parent"].to_numpy())
        yield union_find.batch()


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return ``node, root``, mapping each non-root node to the smallest node in its component.

    Each edge must point from a ``node`` to a smaller ``parent``. Edges are partitioned by node
    only, so a parent with many children does not become a hot key. Every iteration is checkpointed
    to the shared directory.
    """
    while True:
        partitioned = edges.repartition("node").sortWithinPartitions("node")
        stars = checkpoint(partitioned.mapInArrow(_contract_edges, EDGE_SCHEMA))
        endpoints = stars.selectExpr(
            "stack(2, node, parent, parent, NULL) AS (node, parent)"
        )
        node_stats = endpoints.groupBy("node").agg(
            F.min("parent").alias("least"),
            F.max("parent").alias("greatest"),
            F.bool_or(F.isnull("parent")).alias("has_children"),
        )
        if not node_stats.filter(
            "least < greatest OR (has_children AND least IS NOT NULL)"
        ).count():
            return stars.groupBy("node").agg(F.min("parent").alias("root"))
        grandparents = (
            stars.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
        )
        joined = lookup_join(stars, grandparents, ["parent"])
        edges = joined.select(
            "node", F.coalesce("grandparent", "parent").alias("parent")
        )
