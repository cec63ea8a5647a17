"""SentencePiece encoding and decoding with the N best segmentations.

All ways to cut a text into pieces form a lattice. A forward Viterbi pass gives the
best score from the start to every place. Searching backwards from the end, these
scores are exact estimates of what is left, so A* meets the segmentations in order of
their score and stops after N. Pieces never run from one word into the next, so the
lattice is searched word by word, each distinct word once, and the N best texts are
put together from the other segmentations of single words and what these lose.
"""

from __future__ import annotations

import heapq
import os
import re
from array import array
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..sources.tables import table
from .worker_memory import kept

WORDS_HELD = 350_000  # segmented words kept in a worker's memory; only speed depends on it
TOGETHER = 2048  # words whose scores are found together
LONGEST = 24  # characters of such a word; longer ones are searched one by one
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Pieces:
    """A vocabulary of pieces with scores, and byte pieces for characters without one."""

    def __init__(self, pieces: tuple[tuple[str, float, int], ...], byte_ids: tuple[int, ...], best: int):
        self.vocabulary = {text: (score, number) for text, score, number in pieces}
        self.longest = max(map(len, self.vocabulary))
        self.byte_ids = byte_ids
        # Words, cut at characters that no piece holds: these are spelled in bytes whatever stands beside them.
        inside = "".join(re.escape(c) for c in sorted(set("".join(self.vocabulary)) - {" "}))
        self.words = re.compile(f" *[{inside}]+| +|[^ {inside}]")
        self.by_byte = min(score for _, score, _ in pieces) - 10  # a character spelled in bytes comes last
        self.best = best
        self.output = {number: text.encode() for text, _, number in pieces} | {n: bytes([b]) for b, n in enumerate(byte_ids)}
        self.single = frozenset(text for text in self.vocabulary if len(text) == 1)
        self._forget()
        self.others = lru_cache(maxsize=50_000)(self._others)
        # Piece scores by hash, in a table with room for each at or after its place.
        hashes = np.array([self._hash(text) for text in self.vocabulary], np.uint64)
        values = list(self.vocabulary.values())
        self.scores, self.numbers = np.array([*(v[0] for v in values), -np.inf]), np.array([v[1] for v in values], np.int32)  # row -1: no piece
        self.slots, self.known = np.full((1 << 19) + 64, -1, np.int32), hashes
        for i, place in enumerate((hashes >> np.uint64(45)).tolist()):
            while self.slots[place] >= 0:
                place += 1
            self.slots[place] = i

    def _forget(self) -> None:
        """Hold no words. Of a held word are known its place, and there its score, ids as bytes, and what the second best loses."""
        self.held: dict[str, int] = {}
        self.totals, self.losses, self.ids = array("d"), array("d"), []
        self.inexact: set[str] = set()  # words that their ids don't decode to; only spelling in bytes can lose anything

    def _hold(self, words: list[str], totals: Iterable[float], ids: list[bytes], losses: Iterable[float]) -> None:
        self.held.update(zip(words, range(len(self.ids), len(self.ids) + len(words))))
        self.totals.extend(totals)
        self.losses.extend(losses)
        self.ids += ids

    @staticmethod
    def _hash(text: str) -> int:
        value = 0
        for char in text:
            value = (value + ord(char) + 1) * int(_STEP) % (1 << 64)
        return value

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """Row of the piece with each hash, or -1."""
        place = (hashes >> np.uint64(45)).astype(np.int64)
        found = self.slots[place]
        wrong = np.flatnonzero((found >= 0) & (self.known[found] != hashes))
        while len(wrong):
            place[wrong] += 1
            found[wrong] = self.slots[place[wrong]]
            wrong = wrong[(found[wrong] >= 0) & (self.known[found[wrong]] != hashes[wrong])]
        return found

    def _learn(self, words: list[str]) -> None:
        """Hold the best segmentation of each word, and what the second best loses."""
        size, n = max(map(len, words)), len(words)
        codes = np.frombuffer("".join(w.ljust(size, "\0") for w in words).encode("utf-32-le", "surrogatepass"), np.uint32)
        codes = codes.reshape(n, size).T.astype(np.uint64) + np.uint64(1)
        lengths, row = np.array([len(w) for w in words]), np.arange(n)
        arcs = np.full((size + 1, self.longest + 1, n), -1, np.int32)  # by end and length
        for start in range(size):
            value = np.zeros(n, np.uint64)
            for length in range(1, min(self.longest, size - start) + 1):
                value = (value + codes[start + length - 1]) * _STEP
                arcs[start + length, length] = np.where(start + length <= lengths, self._find(value), -1)
        # Scores of the best and second best way to each place, and the length of the best one's last piece.
        first, second = np.full((size + 1, n), -np.inf), np.full((size + 1, n), -np.inf)
        first[0], choice = 0, np.zeros((size + 1, n), np.int64)
        for end in range(1, size + 1):
            reach = min(self.longest, end)
            last = self.scores[arcs[end, 1:reach + 1]]
            through = first[end - reach:end][::-1] + last
            taken = through.argmax(axis=0)
            first[end], choice[end] = through[taken, row], taken + 1
            through[taken, row] = -np.inf
            last += second[end - reach:end][::-1]
            second[end] = np.maximum(through.max(axis=0), last.max(axis=0))
        best, other, end = first[lengths, row], second[lengths, row], lengths.copy()
        ids, counts = np.empty((n, size), np.int32), np.zeros(n, np.int64)  # ids from the right
        while len(live := np.flatnonzero(end)):
            at = end[live]
            taken = choice[at, live]
            counts[live] += 1
            ids[live, size - counts[live]] = self.numbers[arcs[at, taken, live]]
            end[live] = at - taken
        flat, stops = ids.tobytes(), 4 * size * (row + 1)
        self._hold(words, best.tolist(), [flat[a:b] for a, b in zip((stops - 4 * counts).tolist(), stops.tolist())], (best - other).tolist())

    def prepare(self, words: set[str]) -> None:
        """Segment the words that aren't held yet."""
        if len(self.held) > WORDS_HELD:
            self._forget()
        new = sorted((w for w in words if w not in self.held), key=len)
        plain = [w for w in new if len(w) <= LONGEST and self.single.issuperset(w)]
        for at in range(0, len(plain), TOGETHER):
            self._learn(plain[at:at + TOGETHER])
        for word in new:
            if word not in self.held:
                (score, ids), *others = self.segmentations(word, 2)
                self._hold([word], [score], [np.array(ids, np.int32).tobytes()], [score - others[0][0] if others else np.inf])
                if self._bytes(ids) != word.encode("utf-8", "surrogatepass"):
                    self.inexact.add(word)

    def _arcs(self, word: str) -> list[list[tuple[int, float, tuple[int, ...]]]]:
        """For each end: the pieces that end there, as start, score and ids."""
        arcs = [[] for _ in range(len(word) + 1)]
        get = self.vocabulary.get
        for end in range(1, len(word) + 1):
            for start in range(max(0, end - self.longest), end):
                if found := get(word[start:end]):
                    arcs[end].append((start, found[0], (found[1],)))
            if not arcs[end] or arcs[end][-1][0] != end - 1:
                ids = tuple(self.byte_ids[b] for b in word[end - 1].encode("utf-8", "replace"))
                arcs[end].append((end - 1, self.by_byte, ids))
        return arcs

    def segmentations(self, word: str, best: int) -> list[tuple[float, tuple[int, ...]]]:
        """The ``best`` segmentations of ``word`` as score and ids, highest score first, ties by ids."""
        arcs = self._arcs(word)
        forward = [0.0]
        for into in arcs[1:]:
            forward.append(max(forward[start] + score for start, score, _ in into))
        found, paths = [], [(-forward[-1], (), len(word), 0.0)]
        while paths and len(found) < best:
            _, ids, end, behind = heapq.heappop(paths)
            if end == 0:
                found.append((behind, ids))
                continue
            for start, score, own in arcs[end]:
                heapq.heappush(paths, (-(forward[start] + score + behind), own + ids, start, score + behind))
        return found

    def _others(self, word: str) -> list[tuple[float, tuple[int, ...]]]:
        """The best segmentations of ``word`` besides the one that is held, as what they lose and ids."""
        found, own = self.segmentations(word, self.best), tuple(memoryview(self.ids[self.held[word]]).cast("i"))
        return [(found[0][0] - score, ids) for score, ids in found if ids != own][:self.best - 1]

    def encode(self, texts: list[str]) -> list[tuple[list[np.ndarray], list[float], bool]]:
        """For each text the ids and scores of its best segmentations, and whether all of them decode to the text."""
        cut = [self.words.findall(" " + text) if text else [] for text in texts]
        self.prepare({word for words in cut for word in words})
        totals, losses, out = np.array(self.totals), np.array(self.losses), []
        for words in cut:
            places = list(map(self.held.__getitem__, words))
            parts = list(map(self.ids.__getitem__, places))
            total, ids, left = sum(totals[places].tolist()) if places else 0, np.frombuffer(b"".join(parts), np.int32), losses[places] if places else losses[:0]
            # Another word can't be part of the best: this many single changes of these lose less.
            sums, starts = [(0.0, ())], {}
            for _ in range(min(self.best - 1, len(words))):
                i = int(left.argmin())
                if left[i] == np.inf:
                    break  # no word that is left has another segmentation
                left[i], starts[i] = np.inf, sum(map(len, parts[:i])) // 4
                changes = [(0.0, ()), *((loss, ((i, other),)) for loss, other in self.others(words[i]))]
                sums = heapq.nsmallest(self.best, ((a + b, old + new) for a, old in sums for b, new in changes), key=lambda x: x[0])
            exact = ((not self.inexact or self.inexact.isdisjoint(words))
                     and all(self._bytes(other) == words[i].encode("utf-8", "surrogatepass") for _, new in sums for i, other in new))
            found = []
            for _, new in sums:
                pieces, at = [], 0
                for i, other in sorted(new):
                    pieces += [ids[at:starts[i]], np.array(other, np.int32)]
                    at = starts[i] + len(parts[i]) // 4
                found.append(np.concatenate([*pieces, ids[at:]]) if new else ids)
            out.append((found, [total - loss for loss, _ in sums], exact))
        return out

    def _bytes(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.output.__getitem__, ids))

    def decode(self, ids: list[int]) -> str:
        return self._bytes(ids)[1:].decode("utf-8", "replace")


def load_pieces(path: str) -> tuple[tuple[tuple[str, float, int], ...], tuple[int, ...]]:
    """The pieces of a SentencePiece model file, a space for its word mark, and the ids of its byte pieces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    plain, in_bytes = [], {}
    for number in range(model.get_piece_size()):
        text = model.id_to_piece(number)
        if model.is_byte(number):
            in_bytes[int(text[1:-1], 16)] = number
        elif not (model.is_control(number) or model.is_unknown(number) or model.is_unused(number)):
            plain.append((text.replace("▁", " "), model.get_score(number), number))
    if len(in_bytes) < 256 or any(" " in text.lstrip(" ") for text, _, _ in plain):
        raise ValueError("the model needs byte pieces, and no piece may go on after a space")
    return tuple(plain), tuple(in_bytes[b] for b in range(256))


def encode_texts(docs: DataFrame, model: str | None = None, id_col: str = "doc_id", text_col: str = "text",
                 best: int = 3, keep: tuple[str, ...] = ()) -> DataFrame:
    """Encode whole texts with the SentencePiece model file ``model``.

    Returns one row per row of ``docs``: the id, ``ids`` (best segmentation), ``segmentations`` (ids of
    each of the ``best`` best ones, fewer if there are no more, the best first), their ``scores``, ``exact``,
    whether all of them decode to the text, and the columns in ``keep``. ``model`` defaults to ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR; only
    the driver reads it. A null or empty text has no ids and a score of 0. Characters
    without a piece are spelled in bytes. Other columns are ignored.
    """
    plain, in_bytes = load_pieces(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    shared = docs.sparkSession.sparkContext.broadcast((plain, in_bytes))  # the vocabulary, of fixed size

    def scan(batches):
        coder = kept(Pieces, *shared.value, best)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for at in range(0, len(texts), 500):
                found, scores, exact = zip(*coder.encode([text or "" for text in texts[at:at + 500]]))
                flat = [ids for own in found for ids in own]
                lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, flat)], dtype=np.int32), np.concatenate(flat))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, 500), pa.array([own[0] for own in found], pa.list_(pa.int32())),
                     pa.ListArray.from_arrays(np.cumsum([0, *map(len, found)], dtype=np.int32), lists),
                     pa.array(scores, pa.list_(pa.float64())), pa.array(exact), *(c.slice(at, 500) for c in batch.columns[2:])], names=names)

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"), *keep)
    schema = StructType.fromDDL("id bigint, ids array<int>, segmentations array<array<int>>, scores array<double>, exact boolean")
    schema = StructType([*schema.fields, *rows.schema.fields[2:]])
    names = schema.names
    return rows.mapInArrow(scan, schema).withColumnRenamed("id", id_col)


def decode_texts(encoded: DataFrame, model: str | None = None, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """The texts that lists of ids stand for, as ``text``; a null list gives a null text."""
    plain, in_bytes = load_pieces(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    shared = encoded.sparkSession.sparkContext.broadcast((plain, in_bytes))

    def scan(batches):
        coder = kept(Pieces, *shared.value, 1)
        for batch in batches:
            texts = [None if ids is None else coder.decode(ids) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["id", "text"])

    return (encoded.select(F.col(id_col).cast("bigint").alias("id"), F.col(ids_col))
                   .mapInArrow(scan, "id bigint, text string").withColumnRenamed("id", id_col))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids and scores of the best segmentations of every document."""
    return encode_texts(table(spark, tables_dir, "documents"))
