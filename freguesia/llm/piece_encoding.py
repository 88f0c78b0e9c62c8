"""SentencePiece encoding and decoding with a shared-prefix Viterbi pass.

A text is cut into words, each with the marker of the space before it, wherever no piece of the model
could reach over the cut, so each distinct word is encoded once. The distinct words of a block of
text are sorted, which lines them up as a depth-first walk through their trie: the forward states of a
prefix are kept on a stack and reused by all words that share it.

The model's pieces come from byte-pair merges. Their scores are merge ranks, not probabilities, so
the forward pass does not add them up: it keeps, for each prefix, the one last piece with which the
prefix is a valid sequence of merges. A piece is valid after another when merging both together
gives the two again. The result equals the encoder of the sentencepiece library, and characters
outside the vocabulary become byte pieces as there.

Defined results for odd input: null and empty texts have no pieces; repeated rows give repeated results;
an empty table gives an empty result; other columns are ignored. A literal marker character in a text
decodes as a space, as in the library.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from freguesia.llm.tables import limit_batches, read_documents
from freguesia.llm.text_arrays import distinct_words, packed_ids, spread, text_blocks

MARK = "▁"
#: Distinct words and pairs of pieces that a worker remembers before it starts afresh.
REMEMBERED = 300_000


class PieceModel:
    """Pieces of a model file, given as its bytes."""

    def __init__(self, proto: bytes):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_proto=proto)
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.pieces = {model.id_to_piece(i): i for i in plain}
        self.names = {i: p for p, i in self.pieces.items()}
        self.scores = {p: model.get_score(i) for p, i in self.pieces.items()}
        bytes_ = {int(model.id_to_piece(i)[3:5], 16): i for i in ids if model.is_byte(i)}
        self.byte_ids = [bytes_.get(b, model.unk_id()) for b in range(256)]
        plain_bytes = {i: p.replace(MARK, " ").encode() for p, i in self.pieces.items()} | {i: bytes([b]) for b, i in bytes_.items()}
        self.text_of = pa.array([plain_bytes.get(i, b"") for i in ids], pa.large_binary())
        # Bytes that stand next to each other inside some piece; a text can be cut everywhere else.
        self.inside = np.zeros(1 << 16, bool)
        for piece in self.pieces:
            b = np.frombuffer(piece.replace(MARK, " ").encode(), np.uint8).astype(np.int64)
            self.inside[b[:-1] << 8 | b[1:]] = True
        self.trie: dict = {}
        for piece, i in self.pieces.items():
            at = self.trie
            for c in piece:
                at = at.setdefault(c, {})
            at[""] = i
        self.halves = {p: self._halves(p) for p in self.pieces if len(p) > 1}
        self.follows: dict[tuple[int, int], bool] = {}
        self.known: dict[str, bytes] = {}

    def merged(self, word: str, until: int = 1) -> list[str]:
        """Pieces of ``word`` by merging the best neighbours again and again, while more than ``until`` are left.

        Possible merges wait in a heap, best and then leftmost first, so long words take little more than linear time.
        """
        parts: list[str | None] = list(word)
        left, right, n = [i - 1 for i in range(len(parts))], [i + 1 for i in range(len(parts))], len(parts)
        waiting: list[tuple[float, int, str]] = []

        def offer(i: int) -> None:
            if i >= 0 and right[i] < len(parts):
                both = parts[i] + parts[right[i]]
                if both in self.scores:
                    heappush(waiting, (-self.scores[both], i, both))

        for i in range(len(parts)):
            offer(i)
        while waiting and n > until:
            _, i, both = heappop(waiting)
            j = right[i]
            if parts[i] is None or j >= len(parts) or parts[i] + parts[j] != both:
                continue  # one of the two has been merged with another neighbour since
            parts[i], parts[j], right[i], n = both, None, right[j], n - 1
            if right[i] < len(parts):
                left[right[i]] = i
            offer(left[i])
            offer(i)
        return [p for p in parts if p is not None]

    def _halves(self, piece: str) -> tuple[str, str]:
        """The two pieces whose merge gives ``piece``."""
        parts = self.merged(piece, 2)
        return parts[0], parts[-1]

    def _valid(self, a: int, b: int) -> bool:
        """Whether merging both pieces together gives the two again.

        It does unless some merge across their border comes before the merges that built the pieces
        there. The pieces are taken apart along the border, the latest merge first.
        """
        if len(self.follows) > REMEMBERED:
            self.follows.clear()
        left, right, scores, halves = self.names[a], self.names[b], self.scores, self.halves
        # The merge undone last, as (score, whether the left one would have gone first at equal scores).
        undone: tuple[float, int] = (float("-inf"), 0)
        while True:
            across = scores.get(left + right)
            if across is not None and (across, 0) > undone:
                valid = False
                break
            made_left = scores[left] if left in halves else None
            made_right = scores[right] if right in halves else None
            if made_left is None and made_right is None:
                valid = True
                break
            if made_right is None or (made_left is not None and made_left < made_right):
                undone, left = (made_left, 1), halves[left][1]
            else:
                undone, right = (made_right, -1), halves[right][0]
        self.follows[a, b] = valid
        return valid

    def _ids(self, parts: list[str]) -> list[int]:
        out: list[int] = []
        for p in parts:
            out += [self.pieces[p]] if p in self.pieces else [self.byte_ids[b] for b in p.encode()]
        return out

    def encode_words(self, words: list[str]) -> None:
        """Adds sorted distinct words to ``known``.

        For each prefix of the current word the stacks hold its last piece (-1: a character outside
        the vocabulary), where that piece starts, and the trie nodes of pieces that may go on.
        """
        last, start, going = [0], [0], [[]]
        trie, follows, before = self.trie, self.follows, ""
        for word in words:
            if MARK + MARK in word:  # pieces of markers alone share one rank, which breaks the rule on neighbours
                self.known[word] = packed_ids(self._ids(self.merged(word)))
                continue
            shared = 0
            for a, b in zip(word, before):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :], start[shared + 1 :], going[shared + 1 :]
            for depth in range(shared, len(word)):
                c = word[depth]
                nodes = [(at, node[c]) for at, node in going[depth] if c in node]
                if c in trie:
                    nodes.append((depth, trie[c]))
                piece, begin = -1, depth
                for at, node in nodes:
                    if "" in node:
                        i, previous = node[""], last[at]
                        if at == 0 or previous == -1 or (follows[previous, i] if (previous, i) in follows else self._valid(previous, i)):
                            piece, begin = i, at
                            break
                last.append(piece)
                start.append(begin)
                going.append(nodes)
            ids, at = [], len(word)
            while at:
                if last[at] == -1:
                    ids += [self.byte_ids[b] for b in reversed(word[at - 1].encode())]
                else:
                    ids.append(last[at])
                at = start[at]
            self.known[word] = packed_ids(ids[::-1])
            before = word

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts joined, and the offsets of each text's ids."""
        begins = np.zeros(len(data), bool)
        begins[1:] = ~self.inside[data[:-1].astype(np.uint16) << 8 | data[1:]] & (data[1:] & 0xC0 != 0x80)
        filled = offsets[:-1][np.diff(offsets) > 0]
        begins[filled] = True
        starts = np.flatnonzero(begins)
        words, codes = distinct_words(data, starts)
        distinct = [w.replace(" ", MARK) for w in words]
        # The first word of a text gets a marker of its own.
        first = np.searchsorted(starts, filled)
        opening: dict[str, int] = {}
        codes[first] = [opening.setdefault(MARK + distinct[c], len(distinct) + len(opening)) for c in codes[first].tolist()]
        distinct += opening
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self.encode_words(sorted({w for w in distinct if w not in self.known}))
        ids, upto = spread([self.known[w] for w in distinct], codes)
        return ids, upto[np.searchsorted(starts, offsets)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """Texts of the runs of ids, without the marker that each text starts with."""
        parts = self.text_of.take(pa.array(ids))
        at = np.frombuffer(parts.buffers()[1], np.int64)[: len(ids) + 1] if len(ids) else np.zeros(1, np.int64)
        joined = (parts.buffers()[2] or b"") if len(ids) else b""
        whole, ends = memoryview(joined), at[offsets].tolist()
        return [bytes(whole[a + 1 : b]) for a, b in zip(ends[:-1], ends[1:])]


def _lists(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids, pa.int32()))


@lru_cache(maxsize=2)
def piece_model(proto: bytes) -> PieceModel:
    """The model of a worker, kept with the words it knows from task to task."""
    return PieceModel(proto)


def encode(docs: DataFrame, proto: bytes) -> DataFrame:
    """Piece ids of each text: doc_id, ids, n_pieces and same_text (decoding gives the text again,
    with a literal marker as a space)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(proto)
        for batch in batches:
            texts = batch.column(1)
            if pc.any(pc.match_substring(texts, MARK)).as_py():
                texts = pc.replace_substring(texts, MARK, " ")
            for first, last, data, offsets in text_blocks(texts, 1 << 22):
                ids, at = model.encode(data, offsets)
                whole, ends = memoryview(data), offsets.tolist()
                same = [t == whole[a:b] for t, a, b in zip(model.decode(ids, at), ends[:-1], ends[1:])]
                columns = [batch.column(0)[first:last], _lists(ids, at), pa.array(np.diff(at)), pa.array(same)]
                yield pa.record_batch(columns, ["doc_id", "ids", "n_pieces", "same_text"])

    limit_batches(docs.sparkSession)
    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>, n_pieces long, same_text boolean")


def decode(encoded: DataFrame, proto: bytes) -> DataFrame:
    """Texts of encoded documents: doc_id, text. Null ids count as none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(proto)
        for batch in batches:
            lists = batch.column(1)
            sizes = lists.value_lengths().fill_null(0).to_numpy()
            texts = model.decode(lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(sizes)]))
            yield pa.record_batch([batch.column(0), pa.array([t.decode("utf-8", "replace") for t in texts], pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {dict(encoded.dtypes)['doc_id']}, text string")


def model_bytes(folder: str | None = None) -> bytes:
    """The model file ``piece_bpe_32k.model`` of a folder, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def run_piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, with a check that they decode to the same text."""
    return encode(read_documents(spark, folder), model_bytes())
