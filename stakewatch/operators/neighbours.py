"""Euclidean nearest-neighbour search with a per-query cost that does not grow with the data.

A k-d tree partitions the space into cells with roughly equal numbers of candidates. Each probe
(distinct query vector) first searches its own cell to get a search radius, then the closest other
cells within that radius. Spark shuffles probes and candidates by cell, and NumPy computes the
distances in tiles of bounded size.
"""

import sys
from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakewatch.functions.columns import named_columns
from stakewatch.operators.joins import lookup_join
from stakewatch.operators.lineage import checkpoint

CELL_ROWS = 2048
# In ten dimensions a radius intersects many cells, but the closest few hold nearly all neighbours.
CELLS_PER_PROBE = 32
# Maximum candidates collected to choose the splits. Past this limit, cells grow and are tiled.
SAMPLE_ROWS = 500_000
_SAMPLE_ROWS_PER_CELL = 64

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A tree is an array of these nodes. Points below the threshold go to node ``below``, and the rest
# to ``below + 1``. A cell is a leaf node, marked by ``below == 0``.
_SPLIT_DTYPE = np.dtype([("axis", "i4"), ("threshold", "f8"), ("below", "i8")])


def build_kd_tree(sample: np.ndarray, most: float, least: int) -> np.ndarray:
    """Build a k-d tree by splitting cells with more than ``most`` points near their median.

    A split is skipped if it would leave fewer than ``least`` points on either side.
    """
    nodes, pending = [], deque([sample])
    while pending:
        points, split = pending.popleft(), (0, 0.0, 0)
        spread = np.abs(points - np.median(points, axis=0)).mean(axis=0)
        for axis in np.argsort(-spread) if len(points) > most else ():
            values, counts = np.unique(points[:, axis], return_counts=True)
            counts_below = np.cumsum(counts) - counts
            median_idx = np.argmin(np.abs(2 * counts_below - len(points)))
            if least <= counts_below[median_idx] <= len(points) - least:
                split = (axis, values[median_idx], len(nodes) + len(pending) + 1)
                is_below = points[:, axis] < values[median_idx]
                pending += [points[is_below], points[~is_below]]
                break
        nodes.append(split)
    return np.array(nodes, _SPLIT_DTYPE)


def find_cells_within_radius(
    tree: np.ndarray, points: np.ndarray, radius: np.ndarray, most: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find each point's own cell and the closest other cells within its radius.

    Returns parallel arrays of row indices and cell ids, with up to ``most`` cells per point.
    """
    rows = np.arange(len(points))
    nodes = np.zeros(len(points), int)
    offsets = np.zeros_like(points)
    while len(internal := np.flatnonzero(tree["below"][nodes])):
        splits = tree[nodes[internal]]
        split_offset = points[rows[internal], splits["axis"]] - splits["threshold"]
        far_offsets = offsets[internal]
        far_offsets[np.arange(len(internal)), splits["axis"]] = split_offset
        in_radius = np.linalg.norm(far_offsets, axis=1) < radius[rows[internal]]
        nodes[internal] = splits["below"] + (split_offset >= 0)
        rows = np.concatenate([rows, rows[internal][in_radius]])
        nodes = np.concatenate(
            [nodes, (splits["below"] + (split_offset < 0))[in_radius]]
        )
        offsets = np.concatenate([offsets, far_offsets[in_radius]])

        order = np.lexsort((np.linalg.norm(offsets, axis=1), rows))
        closest = order[
            np.arange(len(order)) - np.searchsorted(rows[order], rows[order]) < most
        ]
        rows = rows[closest]
        nodes = nodes[closest]
        offsets = offsets[closest]
    return rows, nodes


def _build_tree(candidates: DataFrame, k: int, cell_rows: int) -> np.ndarray:
    """Build a k-d tree with at least ``k`` candidates per cell, unless there is only one cell."""
    count = candidates.count()
    if count <= cell_rows:
        return np.zeros(1, _SPLIT_DTYPE)
    fraction = min(1.0, _SAMPLE_ROWS_PER_CELL / cell_rows, SAMPLE_ROWS / count)
    sample = [
        vector
        for (vector,) in candidates.select("vector").sample(fraction, 0).collect()
    ]
    return build_kd_tree(np.array(sample), cell_rows * fraction, k)


def _assign_to_cells(points: DataFrame, tree: Broadcast, most: int = 1) -> DataFrame:
    """Emit up to ``most`` rows per point: its own ``cell`` and others within its ``radius``."""

    def assign_cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            radius = (
                batch["radius"].to_numpy()
                if "radius" in batch
                else np.zeros(len(batch))
            )
            rows, cells = find_cells_within_radius(
                tree.value, np.stack(batch["vector"]), radius, most
            )
            yield batch.iloc[rows].assign(cell=cells)

    return points.mapInPandas(
        assign_cells, f"{points.schema.toNullable().toDDL()}, cell BIGINT"
    )


def _salt_expr(num_salts: str) -> str:
    return f"pmod(xxhash64(id), {num_salts})"


def _explode_salts_expr(num_salts: str) -> str:
    return f"explode(sequence(0, {num_salts} - 1))"


def _search_cells(
    probes: DataFrame, candidates: DataFrame, k: int, cell_rows: int
) -> DataFrame:
    """Find the ``k`` nearest candidates for each probe in each tile of its cell.

    Skewed cells are salted on both sides into a grid of tiles, each processed by a single task.
    """

    def search_tile(
        probe_pdf: pd.DataFrame, candidate_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        if probe_pdf.empty or candidate_pdf.empty:
            return pd.DataFrame()
        probe_vecs = np.stack(probe_pdf["vector"])
        candidate_vecs = np.stack(candidate_pdf["vector"])
        centred = candidate_vecs - candidate_vecs[0]
        # Squared distances, omitting a term that is constant for each probe.
        scores = (centred**2).sum(axis=1) - 2 * (
            probe_vecs - candidate_vecs[0]
        ) @ centred.T
        top_k = min(k, len(candidate_vecs))
        top_idx = np.argpartition(scores, top_k - 1, axis=1)[:, :top_k]
        return pd.DataFrame(
            {
                "id": probe_pdf["id"].to_numpy().repeat(top_k),
                "neighbour": candidate_pdf["id"].to_numpy()[top_idx].ravel(),
                "distance": np.linalg.norm(
                    probe_vecs[:, None] - candidate_vecs[top_idx], axis=2
                ).ravel(),
            }
        )

    def count_salts(points: DataFrame, name: str) -> DataFrame:
        return points.groupBy("cell").agg(
            *named_columns(**{name: f"ceil(count(*) / {2 * cell_rows})"})
        )

    # Safe to broadcast: one row per cell, and there are fewer cells than SAMPLE_ROWS.
    grid = F.broadcast(
        count_salts(probes, "height").join(count_salts(candidates, "width"), "cell")
    )
    tile_keys = ("cell", "y", "x")
    probe_tiles = probes.join(grid, "cell").select(
        "cell",
        "id",
        "vector",
        *named_columns(y=_salt_expr("height"), x=_explode_salts_expr("width")),
    )
    candidate_tiles = candidates.join(grid, "cell").select(
        "cell",
        "id",
        "vector",
        *named_columns(y=_explode_salts_expr("height"), x=_salt_expr("width")),
    )
    tiles = probe_tiles.groupBy(*tile_keys).cogroup(candidate_tiles.groupBy(*tile_keys))
    return tiles.applyInPandas(
        search_tile, "id STRING, neighbour STRING, distance DOUBLE"
    )


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    cell_rows: int = CELL_ROWS,
    cells_per_probe: int = CELLS_PER_PROBE,
) -> DataFrame:
    """Return each query's ``k`` nearest candidates: ``id``, ``rank``, ``neighbour``, ``distance``.

    Both inputs need a unique string ``id`` and a ``vector`` (array of doubles). Duplicate query
    vectors are searched once. Duplicate candidate vectors are capped at ``k``, since no result can
    contain more.

    Every query gets a result with exact distances. The search is exact unless the radius intersects
    more than ``cells_per_probe`` cells, in which case it may return slightly farther neighbours.
    """
    capped_candidates = checkpoint(
        candidates.selectExpr(
            "*", "row_number() OVER (PARTITION BY vector ORDER BY id) AS twin"
        )
        .where(f"twin <= {k}")
        .select("id", "vector")
    )
    tree = queries.sparkSession.sparkContext.broadcast(
        _build_tree(capped_candidates, k, cell_rows)
    )
    indexed_candidates = checkpoint(_assign_to_cells(capped_candidates, tree))
    probes = checkpoint(
        _assign_to_cells(
            queries.groupBy("vector").agg(*named_columns(id="min(id)")), tree
        )
    )

    own_cell_matches = checkpoint(
        _search_cells(probes, indexed_candidates, k, cell_rows)
    )
    radii = own_cell_matches.groupBy("id").agg(*named_columns(radius="max(distance)"))
    with_radius = probes.withColumnRenamed("cell", "home").join(radii, "id")
    other_cell_probes = checkpoint(
        _assign_to_cells(with_radius, tree, cells_per_probe).where("cell != home")
    )

    rank = "row_number() OVER (PARTITION BY id ORDER BY distance, neighbour)"
    top_matches = (
        own_cell_matches.unionByName(
            _search_cells(other_cell_probes, indexed_candidates, k, cell_rows)
        )
        .select("*", *named_columns(rank=rank))
        .where(f"rank <= {k}")
        .join(probes, "id")
        .select("vector", "rank", "neighbour", "distance")
    )
    neighbours = lookup_join(queries, top_matches, ["vector"]).where("rank IS NOT NULL")
    return neighbours.select("id", "rank", "neighbour", "distance")
