"""Tests for embedding deduplication against brute-force pairwise cosine similarity."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from stakewatch.llm import cells, crowds, queries, tables, tiles
from stakewatch.llm.embedding_dedup import find_near_duplicate_vectors
from tests.comparing import assert_same_rows
from tests.llm.corpora import brute_force_components, make_df, with_conflicting_columns

SCHEMA = "vec_id LONG, embedding ARRAY<DOUBLE>"


def random_vectors_at_cosine(vectors: np.ndarray, cosine: float, rng) -> np.ndarray:
    """For each unit vector, return a random unit vector at exactly the given cosine similarity."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = cells.l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def reference_duplicate_groups(vectors: np.ndarray) -> list[tuple]:
    is_similar = cells.l2_normalize(vectors) @ cells.l2_normalize(vectors).T >= 0.9
    groups = brute_force_components(
        range(len(vectors)), np.argwhere(is_similar).tolist()
    )
    return [
        (n, int(is_similar[n].sum()) - 1, min(g), min(g) == n)
        for n, g in groups.items()
    ]


def test_spherical_kmeans_centroids_match_cluster_means():
    points = cells.l2_normalize(np.random.default_rng(0).normal(size=(500, 3)))
    centroids = cells.spherical_kmeans(points, 6)
    nearest = (points @ centroids.T).argmax(axis=1)
    means = cells.l2_normalize(
        np.stack([points[nearest == cell].sum(axis=0) for cell in range(6)])
    )
    assert ((means * centroids).sum(axis=1) > 0.999).all()
    assert (cells.find_nearest_cells(points, [centroids], 1)[:, 0] == nearest).all()


@pytest.mark.usefixtures("as_on_a_cluster")
def test_dense_cluster_chain_and_duplicates_match_brute_force(spark):
    rng = np.random.default_rng(1)
    base_vectors = cells.l2_normalize(rng.normal(size=(300, 32)))
    chain = [base_vectors[1]]
    for _ in range(8):
        chain.append(random_vectors_at_cosine(chain[-1][None], 0.96, rng)[0])
    cluster = random_vectors_at_cosine(base_vectors[[0] * 150], 0.95, rng)
    vectors = np.vstack(
        [base_vectors, cluster, cluster[[3] * 50], 7 * base_vectors[2:5], chain[1:]]
    )
    embeddings_df = with_conflicting_columns(
        make_df(spark, enumerate(vectors.tolist()), SCHEMA)
    )
    result_df = find_near_duplicate_vectors(embeddings_df, cell_rows=70, block_rows=40)
    assert_same_rows(result_df.collect(), reference_duplicate_groups(vectors))


@pytest.mark.usefixtures("as_on_a_cluster")
def test_link_counts_are_exact_within_and_between_cluster_cores(spark):
    rng = np.random.default_rng(3)
    base_vectors = cells.l2_normalize(rng.normal(size=(100, 32)))
    centres = np.vstack(
        [base_vectors[:2], random_vectors_at_cosine(base_vectors[:1], 0.88, rng)]
    )
    clusters = [
        random_vectors_at_cosine(centres[[n] * 150], 0.98, rng) for n in range(3)
    ]
    border_vectors = random_vectors_at_cosine(centres[[0] * 60], 0.93, rng)
    vectors = np.vstack(
        [base_vectors, *clusters, border_vectors, clusters[0][[5] * 20]]
    )
    dense_clusters, _ = crowds.find_dense_clusters(vectors, 0.9, 100)
    assert (
        sorted(dense_clusters.families()) == [0, 1, 1, 2]
        and (dense_clusters.cores(vectors) > 0).sum() > 400
    )

    extra_dim_row = (len(vectors), [*centres[0].tolist(), 0.0])
    embeddings_df = make_df(
        spark, [*enumerate(vectors.tolist()), extra_dim_row], SCHEMA
    )
    result_df = find_near_duplicate_vectors(embeddings_df, cell_rows=100, block_rows=40)
    assert_same_rows(
        result_df.collect(),
        [
            *reference_duplicate_groups(vectors),
            (extra_dim_row[0], 0, extra_dim_row[0], True),
        ],
    )


@pytest.mark.parametrize(
    ("cosine", "max_centroids"), [(0.999, 1024), (0.96, 1024), (0.96, 16)]
)
def test_recall_is_high_when_one_third_are_near_duplicates(
    spark, cosine, max_centroids
):
    rng = np.random.default_rng(4)
    base_vectors = cells.l2_normalize(rng.normal(size=(2000, 64)))
    vectors = np.vstack(
        [base_vectors, random_vectors_at_cosine(base_vectors[[0] * 1000], cosine, rng)]
    )
    embeddings_df = make_df(spark, enumerate(vectors.tolist()), SCHEMA)
    result_pdf = find_near_duplicate_vectors(
        embeddings_df, cell_rows=20, max_centroids=max_centroids
    ).toPandas()
    link_counts = result_pdf.sort_values("vec_id").n_links.to_numpy()
    expected_counts = (vectors @ vectors.T >= 0.9).sum(axis=1) - 1
    assert (
        link_counts <= expected_counts
    ).all() and link_counts.sum() >= 0.95 * expected_counts.sum()


@pytest.mark.parametrize(
    ("count", "max_centroids"), [(1500, 1024), (3000, 16), (6000, 1024)]
)
def test_finds_all_links_in_large_sparse_cluster(spark, count, max_centroids):
    rng = np.random.default_rng(5)
    base_vectors = cells.l2_normalize(rng.normal(size=(2 * count // 3, 64)))
    sparse_cluster = [
        random_vectors_at_cosine(base_vectors[:1], cosine, rng)
        for cosine in rng.uniform(0.9, 0.93, count // 3)
    ]
    vectors = np.vstack([base_vectors[1:], *sparse_cluster])
    embeddings_df = make_df(spark, enumerate(vectors.tolist()), SCHEMA)
    result_df = find_near_duplicate_vectors(
        embeddings_df, cell_rows=30, block_rows=200, max_centroids=max_centroids
    )
    assert_same_rows(result_df.collect(), reference_duplicate_groups(vectors))


@pytest.mark.parametrize("threshold", [-0.5, 0.5, 0.9, 0.99])
def test_bound_prunes_distant_buckets_without_missing_neighbours(threshold):
    points = cells.l2_normalize(np.random.default_rng(6).normal(size=(2000, 3)))
    bucket_ids, candidate_mask = cells.fit_buckets(points, 60, 20, threshold).locate(
        points
    )
    assert candidate_mask[:, bucket_ids][points @ points.T >= threshold].all()
    assert threshold < 0.9 or candidate_mask.mean() < 0.5


def test_tiles_cover_each_pair_once_except_within_a_family(spark):
    families = [0] * 9 + [1] * 200 + [3] * 5
    rows = [
        *((node, 7, family) for node, family in enumerate(families)),
        (0, 8, 0),
        (9, 9, 1),
    ]
    members_df = make_df(spark, rows, "node LONG, bucket LONG, family INT")
    tiled_pdf = (
        tiles.partition_into_cross_family_tiles(members_df, 4)
        .toPandas()
        .sort_values("node")
    )
    pair_counts = Counter(
        (a.node, b.node)
        for (_, low, high), tile in tiled_pdf.groupby(list(tiles.TILE_KEYS))
        for a, b in combinations(tile.itertuples(), 2)
        if {a.block, b.block} == {low, high}
    )
    pairs = combinations(range(len(families)), 2)
    assert pair_counts == Counter(
        (a, b) for a, b in pairs if not families[a] == families[b] > 0
    )
    assert (tiled_pdf.family == 1).sum() == 200 * (3 + 2)


@pytest.mark.parametrize("max_centroids", [1024, 16])
def test_recall_is_high_at_threshold_with_no_false_positives(spark, max_centroids):
    rng = np.random.default_rng(2)
    base_vectors = cells.l2_normalize(rng.normal(size=(3000, 64)))
    neighbours = [
        random_vectors_at_cosine(base_vectors[:2000], 0.9001, rng),
        random_vectors_at_cosine(base_vectors[2000:], 0.8999, rng),
    ]
    vectors = np.vstack([base_vectors, *neighbours])
    embeddings_df = make_df(spark, enumerate(vectors.tolist()), SCHEMA)
    result_pdf = find_near_duplicate_vectors(
        embeddings_df, cell_rows=30, max_centroids=max_centroids
    ).toPandas()
    link_counts = result_pdf.sort_values("vec_id").n_links.to_numpy()
    expected_counts = (vectors @ vectors.T >= 0.9).sum(axis=1) - 1
    assert (
        link_counts <= expected_counts
    ).all() and link_counts.sum() >= 0.9 * expected_counts.sum()


def test_invalid_vectors_stay_unlinked_and_extreme_magnitudes_match_by_direction(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    invalid_rows = [*enumerate(invalid_vectors * 2), (None, [3.0, 4.0])]
    similar_rows = [
        (20, [3.0, 4.0]),
        (21, [3e300, 4e300]),
        (22, [3e-300, 4e-300]),
        (23, [0.0, 1.0]),
    ]
    other_dim_rows = [*[(30, [3.0, 4.0, 0.0])] * 2, (31, [1.0] * 5000)]
    result_df = find_near_duplicate_vectors(
        make_df(spark, invalid_rows + similar_rows + other_dim_rows, SCHEMA),
        threshold=0.79,
    )
    assert_same_rows(
        result_df.collect(),
        [
            *((vec_id, 0, vec_id, True) for vec_id, _ in invalid_rows),
            *((vec_id, 3, 20, vec_id == 20) for vec_id, _ in similar_rows),
            *[(30, 1, 30, True)] * 2,
            (31, 0, 31, True),
        ],
    )


def test_similarity_threshold_is_inclusive(spark):
    embeddings_df = make_df(spark, [(1, [3.0, 4.0]), (2, [0.0, 1.0])], SCHEMA)
    result_df = find_near_duplicate_vectors(embeddings_df, threshold=0.8)
    assert sorted(result_df.collect()) == [(1, 1, 1, True), (2, 1, 1, False)]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(make_df(spark, [], SCHEMA)).collect() == []


def test_sample_embeddings_match_brute_force(spark, sample_dir):
    embeddings_pdf = (
        tables.read_embeddings(spark, sample_dir).toPandas().sort_values("vec_id")
    )
    expected = reference_duplicate_groups(
        np.stack(embeddings_pdf.embedding).astype(float)
    )
    assert_same_rows(
        queries.embedding_duplicates(spark, sample_dir).collect(), expected
    )
