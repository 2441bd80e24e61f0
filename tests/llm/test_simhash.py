"""Tests for SimHash fingerprints, Golay keys and near-duplicate groups against brute force."""

import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from stakewatch.llm import golay, queries, simhash, tables
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    brute_force_components,
    make_df,
    generate_text,
    with_conflicting_columns,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.uint64(
        [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles]
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_groups(rows) -> list[tuple]:
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    pairs = combinations(range(len(rows)), 2)
    edges = (
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    )
    components = brute_force_components(range(len(rows)), edges)
    group_ids = (
        min({rows[m][0] for m in components[n]} - {None}, default=None)
        for n in components
    )
    return [
        (row[0], fingerprint, group_id)
        for row, fingerprint, group_id in zip(rows, fingerprints, group_ids)
    ]


@pytest.fixture(scope="module")
def rows():
    """Edge cases, duplicates, and a chain of revisions whose ends match only transitively."""
    words = generate_text(400, seed=1).split()
    revisions = []
    for step in range(60):
        words[6 * step] = f"edit{step}"
        revisions.append((100 + step, " ".join(words)))
    duplicates = [
        (n, generate_text(50, seed=2).upper() if n % 2 else generate_text(50, seed=2))
        for n in range(40)
    ]
    return [
        *EDGE_CASE_ROWS,
        *revisions,
        *duplicates,
        *enumerate(["one", "two words", "É", "é"], 300),
    ]


def test_every_word_decodes_to_a_codeword_within_three_bits():
    words = np.arange(2**golay.BITS)
    assert set(np.bincount(golay.decode(words))) == {1 + 23 + 253 + 1771}
    row_indices, _ = golay.fuzzy_keys(words[:4096])
    assert set(np.bincount(row_indices)) == {1, 6}


@pytest.mark.parametrize("distance", range(6))
def test_fingerprints_within_hamming_distance_share_a_bucket_key(distance):
    rng = np.random.default_rng(distance)
    if distance <= 3:
        flips = [
            bits
            for count in range(distance + 1)
            for bits in combinations(range(64), count)
        ]
    else:
        flips = [
            rng.choice(64, distance, replace=False).tolist() for _ in range(20_000)
        ]
    masks = np.array([sum(1 << bit for bit in bits) for bits in flips], np.uint64).view(
        np.int64
    )
    originals = np.sort(rng.integers(-(2**63), 2**63 - 1, len(masks)))
    flipped_to_original = dict(zip((originals ^ masks).tolist(), originals.tolist()))
    matched = set()
    for layout in simhash.key_layouts(distance):
        original_keys, flipped_keys = (
            simhash.bucket_keys(side, layout) for side in (originals, originals ^ masks)
        )
        key_pairs = set(zip(*(column.tolist() for column in original_keys)))
        shared = key_pairs.intersection(
            zip(
                map(flipped_to_original.get, flipped_keys[0].tolist()),
                flipped_keys[1].tolist(),
            )
        )
        matched.update(fingerprint for fingerprint, _ in shared)
    assert len(matched) == len(masks)


def test_random_fingerprints_have_low_key_collision_rate():
    fingerprints = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 20_000)
    keys = [
        simhash.bucket_keys(fingerprints, layout)[1]
        for layout in simhash.key_layouts(3)
    ]
    bucket_sizes = np.unique(np.concatenate(keys), return_counts=True)[1]
    assert (bucket_sizes * (bucket_sizes - 1)).sum() < 1e-6 * len(fingerprints) ** 2


@pytest.mark.usefixtures("as_on_a_cluster")
def test_groups_match_brute_force(spark, rows):
    actual = simhash.find_near_duplicates(
        with_conflicting_columns(make_df(spark, rows)), block_rows=4
    ).collect()
    assert_same_rows(
        (
            (doc_id, fingerprint % 2**64, group_id)
            for doc_id, fingerprint, group_id in actual
        ),
        reference_groups(rows),
    )


def test_deduplication_keeps_one_row_per_group(spark, rows):
    documents = with_conflicting_columns(make_df(spark, rows))
    deduplicated = simhash.drop_near_duplicates(documents)
    assert deduplicated.dtypes == documents.dtypes
    expected = {
        row for row, group in zip(rows, reference_groups(rows)) if row[0] == group[2]
    }
    assert_same_rows(deduplicated["doc_id", "text"].collect(), expected)


def test_empty_input_returns_no_groups(spark):
    assert simhash.find_near_duplicates(make_df(spark, [])).collect() == []


def test_sample_corpus_groups_match_brute_force(spark, sample_dir):
    expected = reference_groups(
        tables.read_documents(spark, sample_dir)["doc_id", "text"].collect()
    )
    assert_same_rows(
        queries.simhash_duplicates(spark, sample_dir).collect(),
        (
            (doc_id, f"{fingerprint:016x}", group_id)
            for doc_id, fingerprint, group_id in expected
        ),
    )
