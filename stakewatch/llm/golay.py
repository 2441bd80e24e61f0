"""Fuzzy hashing with the binary Golay code, tolerant of a single bit flip.

The code is perfect: each 23-bit word is within Hamming distance 3 of exactly one of its 4,096
codewords. Decoding therefore partitions all words into 4,096 cells, and a word's 23 single-bit
neighbours fall in its own cell or in one of five others.
"""

from itertools import combinations

import numpy as np

BITS = 23
INDEX_BITS = 12
# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1
_GENERATOR = 0b110001110101
_CHECK_BITS = BITS - INDEX_BITS


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    remainder = words.copy()
    for shift in reversed(range(INDEX_BITS)):
        remainder ^= (remainder >> (_CHECK_BITS + shift) & 1) * (_GENERATOR << shift)
    return remainder


def _build_error_table() -> np.ndarray:
    error_positions = (
        bits for weight in range(4) for bits in combinations(range(BITS), weight)
    )
    errors = np.array(
        [sum(1 << bit for bit in bits) for bits in error_positions], np.int64
    )
    return errors[np.argsort(_compute_syndromes(errors))]


_ERRORS = _build_error_table()


def decode(words: np.ndarray) -> np.ndarray:
    """Return the 12-bit index of the nearest codeword for each word."""
    return (words ^ _ERRORS[_compute_syndromes(words)]) >> _CHECK_BITS


def _build_neighbour_offsets() -> np.ndarray:
    """Build the table of XOR offsets from a word's index to its neighbours' indices.

    The offsets depend only on the word's syndrome.
    """
    neighbours = decode(_ERRORS[:, None] ^ (1 << np.arange(BITS)))
    return np.array(
        [np.resize(np.unique(offsets), 6) for offsets in neighbours], np.int16
    )


_NEIGHBOUR_OFFSETS = _build_neighbour_offsets()


def fuzzy_keys(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and hash keys, one or six per word. Words one bit apart share a key.

    A key is the unordered pair of the word's own index and a neighbour's. Encoding both cells makes
    it far more selective than the neighbour's index alone.
    """
    offsets = _NEIGHBOUR_OFFSETS[_compute_syndromes(words)]
    rows, slots = np.nonzero((offsets != 0) | (np.arange(6) == 0))
    cells = decode(words)[rows]
    neighbours = cells ^ offsets[rows, slots]
    return rows, np.minimum(cells, neighbours) << INDEX_BITS | np.maximum(
        cells, neighbours
    )
