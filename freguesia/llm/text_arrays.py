"""Texts of an Arrow column as one array of bytes, for vectorised work inside tasks."""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: An odd multiplier, so that it has an inverse modulo 2**64.
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def text_blocks(column: pa.Array, max_bytes: int = 1 << 21) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``max_bytes``: first row, row after the last, bytes, offsets.

    Offsets are relative to the bytes, one more than rows. Nulls count as empty. A longer text is a
    run of its own.
    """
    if not len(column):
        return
    if column.null_count:
        column = pc.fill_null(column, "")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(column.buffers()[1], kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1)
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last
    # Idle workers would otherwise hold on to the memory of their largest batch.
    pa.default_memory_pool().release_unused()


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@lru_cache(maxsize=4)
def _powers(bits: int, base: int) -> np.ndarray:
    powers = np.full(1 << bits, np.uint64(base), np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """Powers 0 to n - 1, at least, of the base or of its inverse."""
    return _powers(max(16, int(n).bit_length()), int(INVERSE if inverse else BASE))


def byte_values(fold_case: bool = False) -> np.ndarray:
    """A fixed random 64-bit value for each byte; optionally the same for A-Z as for a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * BASE)
    if fold_case:
        values[65:91] = values[97:123]
    return values


def prefix_hashes(data: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Polynomial hash of every prefix, modulo 2**64; one more than bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * powers(len(data))[: len(data)], out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the bytes of each range, whatever its place."""
    return (sums[ends] - sums[starts]) * powers(len(sums), inverse=True)[starts]


def distinct_words(data: np.ndarray, starts: np.ndarray) -> tuple[list[str], np.ndarray]:
    """Distinct strings among the pieces of ``data`` that begin at ``starts``, and the number of each piece's string."""
    spans = pa.array(np.append(starts, len(data)), pa.int64()).buffers()[1]
    words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, spans, pa.py_buffer(data)]).dictionary_encode()
    return words.dictionary.to_pylist(), words.indices.to_numpy().astype(np.int64)


def packed_ids(ids: list[int]) -> bytes:
    """Ids as 32-bit numbers; a worker remembers many short lists, which take far more room."""
    return array("i", ids).tobytes()


def spread(found: list[bytes], codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The packed ids named by ``codes``, joined, and where each begins (one more than codes)."""
    lengths = np.fromiter(map(len, found), np.int64, len(found)) // 4
    joined = np.frombuffer(b"".join(found), np.int32)
    at = np.cumsum(lengths) - lengths
    upto = np.concatenate([[0], np.cumsum(lengths[codes])])
    return joined[np.repeat(at[codes] - upto[:-1], lengths[codes]) + np.arange(upto[-1])], upto
