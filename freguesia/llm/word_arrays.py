"""Words of an Arrow column of texts as arrays, for vectorised work inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from freguesia.llm.text_arrays import byte_values, mix, powers, prefix_hashes, range_hashes, text_blocks

#: Whether a byte is one of the six ASCII white-space characters, which part words.
WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


@dataclass(frozen=True)
class WordBlock:
    """The words of rows ``begin`` to ``end`` of a column.

    A word is ``data[starts[k]:ends[k]]``; the words of text k are ``first[k]`` to ``first[k + 1]``.
    """

    begin: int
    end: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def numbers(self) -> np.ndarray:
        """A number for each word, equal for equal words of the block only."""
        dark = self.data[~WHITE[self.data]]
        upto = np.append(0, np.cumsum(self.ends - self.starts))
        words = pa.Array.from_buffers(pa.large_binary(), len(self.starts), [None, pa.py_buffer(upto), pa.py_buffer(dark)])
        return words.dictionary_encode().indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """A 64-bit hash for each word, the same in every block."""
        return mix(range_hashes(prefix_hashes(self.data, byte_values()), self.starts, self.ends))

    def joined(self, keep: np.ndarray) -> list[bytes]:
        """Each text's words that ``keep`` marks, joined by one space."""
        sizes = np.where(keep, self.ends - self.starts + 1, 0)
        upto = np.append(0, np.cumsum(sizes))
        words = np.flatnonzero(keep)
        at = np.repeat(self.starts[words] - upto[words], sizes[words]) + np.arange(upto[-1])
        # The byte after a word becomes the space; the last word of the block may have none.
        out = self.data[np.minimum(at, len(self.data) - 1)]
        out[upto[words + 1] - 1] = 32
        whole = out.tobytes()
        return [whole[a : max(a, b - 1)] for a, b in pairwise(upto[self.first].tolist())]


def word_blocks(column: pa.Array) -> Iterator[WordBlock]:
    """The words of all texts, in blocks of whole texts. Nulls have no words."""
    for begin, end, data, offsets in text_blocks(column):
        dark = ~WHITE[data]
        before, after = np.append(False, dark)[:-1], np.append(dark, False)[1:]
        # A text's last word and the next one's first don't join.
        before[offsets[:-1][offsets[:-1] < len(data)]] = False
        after[offsets[1:][offsets[1:] > 0] - 1] = False
        starts = np.flatnonzero(dark & ~before)
        yield WordBlock(begin, end, data, starts, np.flatnonzero(dark & ~after) + 1, np.searchsorted(starts, offsets))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hash of every run of ``width`` neighbours among 64-bit word values."""
    if len(words) < width:
        return np.empty(0, np.uint64)
    sums = np.append(np.uint64(0), np.cumsum(words * powers(len(words))[: len(words)]))
    return mix((sums[width:] - sums[:-width]) * powers(len(sums), inverse=True)[: len(sums) - width])
