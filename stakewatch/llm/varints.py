"""Varint (LEB128) encoding and decoding of unsigned integer sequences, seven bits per byte."""

import numpy as np
import pyarrow as pa

_CONTINUATION_BIT = 0x80


def pack(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Encode each sequence in ``values`` as one binary value.

    ``starts`` holds the start index of each sequence, beginning with 0.
    """
    byte_counts = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        byte_counts += values >= 1 << bits
    offsets = np.zeros(len(values) + 1, np.int32)
    np.cumsum(byte_counts, dtype=np.int32, out=offsets[1:])

    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(values):
        has_more = values >= _CONTINUATION_BIT
        data[positions] = values.astype(np.uint8) | has_more * np.uint8(
            _CONTINUATION_BIT
        )
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    sequence_offsets = np.append(offsets[starts], offsets[-1])
    buffers = [None, pa.py_buffer(sequence_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def unpack(packed: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`pack` into the original values and start indices."""
    sequences = packed.to_numpy(zero_copy_only=False)
    data = np.frombuffer(b"".join(sequences), np.uint8)
    ends = np.flatnonzero(data < _CONTINUATION_BIT).astype(np.int32)
    byte_counts = np.diff(ends, prepend=np.int32(-1)).astype(np.uint8)
    values = data[ends].astype(np.uint64)
    for offset in range(1, byte_counts.max(initial=0)):
        has_more = byte_counts > offset
        values[has_more] = values[has_more] << 7 | data[ends[has_more] - offset] & (
            _CONTINUATION_BIT - 1
        )
    lengths = np.fromiter(map(len, sequences), np.int32, len(sequences))
    return values, np.searchsorted(ends, np.cumsum(lengths, dtype=np.int32) - lengths)
