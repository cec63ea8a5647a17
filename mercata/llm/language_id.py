"""Language identification by cross-parsing entropy.

The text of each language is kept as a suffix automaton, which knows every substring of
it. A text is parsed into phrases, each the longest match from where the last one
ended; the language it resembles most needs the fewest. Counts are normalised by the
information of one phrase, the logarithm of the language's text size.

Texts are parsed in stretches of 256 characters side by side, one character of every
stretch at a time, so that a very long text parses like many short ones.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from ..operators.ranking import top_k_per_group
from ..sources.tables import table
from .worker_memory import kept

STRETCH = 256


def _automaton(text: str) -> list[dict[str, int]]:
    """Transitions of the smallest automaton that accepts exactly the substrings of ``text``."""
    edges, link, length, last = [{}], [-1], [0], 0
    for char in text:
        new = len(edges)
        edges.append({}); link.append(0); length.append(length[last] + 1)
        state, last = last, new
        while state >= 0 and char not in edges[state]:
            edges[state][char] = new
            state = link[state]
        if state < 0:
            continue
        target = edges[state][char]
        if length[target] == length[state] + 1:
            link[new] = target
            continue
        copy = len(edges)
        edges.append(dict(edges[target])); link.append(link[target]); length.append(length[state] + 1)
        link[target] = link[new] = copy
        while state >= 0 and edges[state].get(char) == target:
            edges[state][char] = copy
            state = link[state]
    return edges


def normalise(text: str) -> str:
    """Letters in lower case, each run of anything else as one space."""
    return re.sub(r"[\W\d_]+", " ", text.lower())


class Parser:
    """Counts the phrases of texts in each language."""

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        self.languages = [name for name, _ in samples]
        letters = sorted(set("".join(text for _, text in samples)))
        self._code = np.full(0x110000, len(letters), np.uint8 if len(letters) < 254 else np.uint16)
        self._code[[ord(c) for c in letters]] = range(len(letters))
        self._width = len(letters) + 2  # the letters, any other character, the end of a stretch
        self._steps, self._bits = [], []
        place = {c: i for i, c in enumerate(letters)}
        for _, text in samples:
            edges = _automaton(text)
            # A step holds twice the next state, plus one if a new phrase began.
            first = np.ones(self._width, np.int32)
            for char, state in edges[0].items():
                first[place[char]] = 2 * state + 1
            steps = np.tile(first, (len(edges), 1))
            for state, out in enumerate(edges):
                for char, to in out.items():
                    steps[state, place[char]] = 2 * to
            steps[:, -1] = 2 * np.arange(len(edges))
            self._steps.append(steps.ravel())
            self._bits.append(np.log2(len(text) + 2))

    def costs(self, texts: list[str]) -> np.ndarray:
        """Normalised phrase counts, a row for each text and a column for each language."""
        codes = [self._code[np.frombuffer(normalise(t).encode("utf-32-le", "replace"), np.uint32)] for t in texts]
        counts = np.array([-(-len(c) // STRETCH) for c in codes])
        lines = np.full((counts.sum(), STRETCH), self._width - 1, self._code.dtype)
        flat, at = lines.reshape(-1), np.cumsum(counts) - counts
        for start, code in zip(at * STRETCH, codes):
            flat[start:start + len(code)] = code
        columns = np.ascontiguousarray(lines.T)
        owner = np.repeat(np.arange(len(texts)), counts)
        out = np.zeros((len(texts), len(self.languages)))
        for i, steps in enumerate(self._steps):
            state, phrases = np.zeros(len(lines), np.int32), np.ones(len(lines), np.int32)
            for column in columns:
                step = steps[state * self._width + column]
                phrases += step & 1
                state = step >> 1
            out[:, i] = np.bincount(owner, phrases, len(texts)) * self._bits[i]
        return out


def learn(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
          documents: int = 60, chars: int = 40_000) -> tuple[tuple[str, str], ...]:
    """A sample of normalised text for each language of the labelled ``docs``, sorted by language.

    It is bounded: at most ``documents`` texts a language, in a fixed random order, and of these
    the ones that fit into ``chars`` characters; the first is cut to that size if it is longer. Texts without a letter teach nothing.
    """
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    chosen = top_k_per_group(labelled.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang")), ["lang"],
                             [F.xxhash64("id"), F.col("id")], documents)
    rows = (labelled.select(F.col(id_col).alias("id"), F.substring(text_col, 1, chars).alias("text"))
                    .join(F.broadcast(chosen), "id").select("lang", "rank", "text").collect())  # the documented bound
    samples: dict[str, str] = {}
    for row in sorted(rows, key=lambda r: (r.lang, r["rank"], r.text)):
        held, text = samples.get(row.lang, ""), normalise(row.text)
        if text.strip() and (len(held) + len(text) < chars or not held):
            samples[row.lang] = held + text + " "
    return tuple(sorted(samples.items()))


def identify(docs: DataFrame, samples: tuple[tuple[str, str], ...], id_col: str = "doc_id", text_col: str = "text",
             keep: tuple[str, ...] = ()) -> DataFrame:
    """``lang_pred`` and ``score`` for every row of ``docs``, with its id and the columns in ``keep``.

    The score is the share of phrases that the best language saves over the second best, 0 to 1.
    A text that is null or has no letter gets ``und`` and 0, as does any text if nothing was
    learned. Ties go to the first language in order of name. Only the text counts; other columns
    are ignored.
    """
    def scan(batches):
        for batch in batches:
            texts = batch.column(1).to_pylist()
            some = [i for i, t in enumerate(texts) if samples and t and any(map(str.isalpha, t))]
            names, scores = ["und"] * len(texts), np.zeros(len(texts))
            for at in range(0, len(some), 500):
                part = some[at:at + 500]
                costs = kept(Parser, samples).costs([texts[i] for i in part])
                best = costs.argmin(axis=1)
                for i, b in zip(part, best):
                    names[i] = samples[b][0]
                if len(samples) > 1:
                    low = np.partition(costs, 1, axis=1)
                    scores[part] = 1 - low[:, 0] / low[:, 1]
                else:
                    scores[part] = 1
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(scores), *batch.columns[2:]],
                                             names=names_out)

    rows = docs.select(F.col(id_col).cast("bigint"), F.col(text_col), *keep)
    schema = StructType([StructField(id_col, LongType()), StructField("lang_pred", StringType()), StructField("score", DoubleType()),
                         *rows.schema.fields[2:]])
    names_out = schema.names
    return rows.mapInArrow(scan, schema)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of them; ``held_out`` marks the rest."""
    docs = table(spark, tables_dir, "documents", "doc_id", "text", "lang")
    fold = lambda: F.crc32(F.col("doc_id").cast("string")) % 3
    samples = learn(docs.where(fold() != 1))
    found = identify(docs, samples)
    return found.select("doc_id", F.coalesce(fold() == 1, F.lit(False)).alias("held_out"), "lang_pred", "score")
