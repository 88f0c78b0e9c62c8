"""Stretches of text that repeat themselves: "a b c a b c a b", found by a suffix automaton.

A run is a stretch of words whose smallest period fits into it at least twice and that no neighbouring word
continues. It need not be exact copies of a line: a page caught in a loop in the middle of a sentence is one run.

The automaton of a stretch of words holds every string that occurs in it; its suffix links form a tree. For
each word in turn, the path from the node of everything read so far up to the root holds all strings that end
there. A link-cut tree keeps where each of them ended last: strings that ended together lie on one preferred
path, and access recolours them all at once. If a string of some length ended last at a distance no longer than
itself, the two occurrences touch: a square. Its left end is as far as the two ends agree, and as long as the
square is found again with every further word, the run goes on.

Few texts repeat themselves, so the automaton only sees stretches that can hold a run. Half the least length of
words recurs within any run, and its recurring windows cover it. Windows that don't recur are struck out, then
those that recur in another stretch only, and so on. This never removes part of a run.

Memory is about one kilobyte for each word of the longest such stretch.

Defined results for odd input: null and empty texts have no words and no runs; repeated rows each get their own
result; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freguesia.llm.tables import limit_batches
from freguesia.llm.text_arrays import BASE, mix
from freguesia.llm.word_arrays import WordBlock, window_hashes, word_blocks

LEAST_LENGTH = 12
#: How often stretches are narrowed before the automaton takes over.
PASSES = 6


class SuffixAutomaton:
    """All strings of a sequence. ``ends`` has the node of each prefix, ``link`` each node's suffix link."""

    def __init__(self, words: list[int]):
        length, link, after = [0], [-1], [{}]
        last, self.ends = 0, []
        for word in words:
            node = len(length)
            length.append(length[last] + 1)
            link.append(0)
            after.append({})
            while last >= 0 and word not in after[last]:
                after[last][word] = node
                last = link[last]
            if last >= 0:
                target = after[last][word]
                if length[target] != length[last] + 1:
                    copy = len(length)
                    length.append(length[last] + 1)
                    link.append(link[target])
                    after.append(after[target].copy())
                    link[target] = copy
                    while last >= 0 and after[last].get(word) == target:
                        after[last][word] = copy
                        last = link[last]
                    target = copy
                link[node] = target
            last = node
            self.ends.append(node)
        self.length, self.link = length, link


class LastEnds:
    """A link-cut tree over suffix links: each preferred path is a splay tree, ordered by depth.

    All strings of a preferred path ended last at the same place, which the root of its splay tree knows.
    """

    def __init__(self, link: list[int]):
        self.up = list(link)
        self.above, self.below = [-1] * len(link), [-1] * len(link)
        self.end = [-1] * len(link)

    def _rotate(self, x: int) -> None:
        up, above, below = self.up, self.above, self.below
        p = up[x]
        g = up[p]
        if above[p] == x:
            child = above[p] = below[x]
            below[x] = p
        else:
            child = below[p] = above[x]
            above[x] = p
        if child >= 0:
            up[child] = p
        up[p], up[x] = x, g
        if g >= 0:
            if above[g] == p:
                above[g] = x
            elif below[g] == p:
                below[g] = x

    def _splay(self, x: int) -> None:
        up, above, below = self.up, self.above, self.below
        while (p := up[x]) >= 0 and (above[p] == x or below[p] == x):
            g = up[p]
            if g >= 0 and (above[g] == p or below[g] == p):
                self.end[x] = self.end[g]
                self._rotate(p if (above[p] == x) == (above[g] == p) else x)
            else:
                self.end[x] = self.end[p]
            self._rotate(x)

    def access(self, x: int, end: int) -> list[tuple[int, int]]:
        """Lets all strings from node x up end at ``end``; returns (last end, deepest node) for each former path."""
        former, deeper = [], -1
        while x >= 0:
            self._splay(x)
            if (rest := self.below[x]) >= 0:
                self.end[rest] = self.end[x]
            self.below[x] = deeper
            if self.end[x] >= 0:
                former.append((self.end[x], x))
            deeper, x = x, self.up[x]
        self.end[deeper] = end
        return former


def periodic_runs(words: list[int]) -> list[tuple[int, int, int]]:
    """(start, length, smallest period) of every run of two periods or more."""
    automaton = SuffixAutomaton(words)
    tree, length = LastEnds(automaton.link), automaton.length
    reach: dict[tuple[int, int], int] = {}
    for i, node in enumerate(automaton.ends):
        for j, deepest in tree.access(node, i):
            if i - j <= length[deepest]:
                reach[j - length[deepest] + 1, i - j] = i + 1
    return [(start, end - start, period) for (start, period), end in reach.items()]


def repeating_stretches(numbers: np.ndarray, text: np.ndarray, least: int) -> list[tuple[int, int]]:
    """Stretches of words that may hold runs of ``least`` words or more; every such run lies in one of them."""
    width = least // 2
    hashes = window_hashes(mix((numbers + 1).astype(np.uint64) * BASE), width)
    at = np.flatnonzero(text[: len(hashes)] == text[width - 1 :][: len(hashes)])
    part = text[at]
    for _ in range(PASSES):
        key = mix(hashes[at] + part.astype(np.uint64) * BASE)
        order = np.argsort(key)
        same = key[order][1:] == key[order][:-1]
        again = np.zeros(len(at), bool)
        again[order[1:][same]] = again[order[:-1][same]] = True
        done = again.all()
        at = at[again]
        new = np.append(True, (at[1:] > at[:-1] + width) | (text[at[1:]] != text[at[:-1]]))[: len(at)]
        part = np.cumsum(new)
        if done:
            break
    first = np.flatnonzero(new)
    return list(zip(at[first].tolist(), (at[np.append(first[1:], len(at)) - 1] + width).tolist())) if len(at) else []


def block_runs(block: WordBlock, least: int) -> list[list[tuple[int, int, int]]]:
    """For each text of the block its runs in order: start and length in words, period."""
    numbers, text = block.numbers(), block.text_of_word()
    found: list[list[tuple[int, int, int]]] = [[] for _ in range(block.end - block.begin)]
    for begin, end in repeating_stretches(numbers, text, least):
        k = text[begin]
        shift = begin - int(block.first[k])
        found[k] += [(shift + s, n, p) for s, n, p in periodic_runs(numbers[begin:end].tolist()) if n >= least]
    return [sorted(runs, key=lambda r: (r[0], r[2])) for runs in found]


RUN = pa.struct([(c, pa.int64()) for c in ("start", "length", "period")])


def _collapsed(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in word_blocks(batch.column(1)):
                found, keep = block_runs(block, least), np.ones(len(block.starts), bool)
                for first, runs in zip(block.first.tolist(), found):
                    for start, length, period in runs:
                        keep[first + start + period : first + start + length] = False
                rows = [[dict(zip(("start", "length", "period"), r)) for r in runs] for runs in found]
                ids = batch.column(0).slice(block.begin, len(rows))
                yield pa.record_batch([ids, pa.array(rows, pa.list_(RUN)), pa.array(block.joined(keep), pa.string())], ["doc_id", "runs", "collapsed"])

    return run


def without_loops(docs: DataFrame, least: int = LEAST_LENGTH) -> DataFrame:
    """The runs of ``least`` words or more, and the text with one period left of each.

    Returns doc_id, runs (start, length and period in words, in order of start and period) and collapsed.
    """
    limit_batches(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select("doc_id", "text").mapInArrow(_collapsed(least), schema)


def loop_report(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one, and digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("before"), (-r.period).alias("shorter"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start.cast("string"), r.length.cast("string"), r.period.cast("string")), F.lit("\n")))
    found = without_loops(docs).withColumn("longest", longest)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.before")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.shorter")).alias("period"),
        F.expr("1000 * longest.length div -longest.shorter").alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
