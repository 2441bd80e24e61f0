"""Vectorised tokenization of text batches within a task, avoiding a Python object per word."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 4 * 2**20
# Odd bit-mixing multipliers from SplitMix64.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens, in text order.

    For each token, ``entry`` is its index in ``vocabulary`` and ``row`` is the index of its text.
    """

    vocabulary: pa.Array
    entry: np.ndarray
    row: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize on ASCII whitespace. Null texts produce no tokens."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = token_lists.flatten().dictionary_encode()
    token_ids = encoded.indices.to_numpy()
    non_empty = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[token_ids]
    return TokenizedTexts(
        encoded.dictionary,
        token_ids[non_empty],
        pc.list_parent_indices(token_lists).to_numpy()[non_empty],
    )


def hash_words(vocabulary: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    encoded = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh64_intdigest, encoded), np.uint64, len(encoded))


def extend_hashes(hashes: np.ndarray, next_hashes: np.ndarray) -> np.ndarray:
    """Combine each sequence's hash with the hash of its next item."""
    mixed = hashes * _HASH_MULTIPLIER + next_hashes
    mixed ^= mixed >> np.uint64(31)
    mixed *= _MIX_MULTIPLIER
    return mixed


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield slices of about ``max_bytes`` to bound memory use. Individual texts are never split."""
    end_offsets = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())
    boundaries = np.flatnonzero(np.diff(end_offsets // max_bytes)) + 1
    for start, stop in pairwise([0, *boundaries.tolist(), len(texts)]):
        yield texts[start:stop]
