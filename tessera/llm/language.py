"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts counted on labelled texts.  A byte's
probability comes from the longest context that has seen it; every context that
has not passes on its escape probability.  The counts are frozen after training,
so a word always has the same code length and a text's is the sum of its words'.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import WordTable, columns
from tessera.session import ship_package

ORDER = 4  # bytes of context before the predicted byte
UNKNOWN = "und"
FOREIGN = 50.0  # surplus bits from which a text is in none of the learned languages
_LETTERS = re.compile(rb"[^0-9a-z\x80-\xff]*[a-z\x80-\xff]+[^0-9a-z\x80-\xff]*")


def _windows(word: bytes) -> list[bytes]:
    """Each byte of the word after its context; a word begins with a blank."""
    word = b" " + word
    return [word[max(0, i - ORDER):i + 1] for i in range(1, len(word))]


def sample_labelled(docs: DataFrame, per_language: int) -> DataFrame:
    """About ``per_language`` rows of each language, or all if there are fewer.

    The texts stay where they are: only the counts, one row per language, are sent round.
    """
    labelled = docs.select("doc_id", "lang", "text").where("lang IS NOT NULL AND text IS NOT NULL")
    counts = labelled.groupBy("lang").agg(F.count("*").alias("n"))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) * F.col("n")
    return labelled.join(F.broadcast(counts), "lang").where(draw < per_language * 1_000_000).select("lang", "text")


def train(docs: DataFrame, per_language: int = 400, least: int = 2) -> dict[str, dict[bytes, int]]:
    """Counts of bytes in their contexts by language, from rows of (doc_id, lang, text).

    Fitted on about ``per_language`` whole texts of each language; windows seen
    fewer than ``least`` times are dropped.
    """
    ship_package(docs.sparkSession)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = defaultdict(Counter)
        for batch in batches:
            for lang, text in columns(batch, "lang", "text"):
                seen[lang].update(text.lower().split())
        for lang, words in seen.items():
            grams = Counter()
            for word, n in words.items():
                for window in _windows(word):
                    grams[window] += n
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams)), pa.array(list(grams), pa.binary()),
                                              pa.array(list(grams.values()), pa.int64())], ["lang", "gram", "n"])

    rows = (sample_labelled(docs, per_language).withColumn("text", F.col("text").cast("binary"))
            .mapInArrow(step, "lang string, gram binary, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")).where(F.col("n") >= least))
    model = defaultdict(dict)
    for lang, gram, n in rows.collect():  # bounded by the size of the sample
        model[lang][bytes(gram)] = n
    return dict(model)


class CodeLengths:
    """Bits that each language's frozen context tree needs for a text."""

    def __init__(self, model: dict[str, dict[bytes, int]]):
        self.languages = sorted(model)
        self.trees = []
        for lang in self.languages:
            tree = defaultdict(Counter)  # context -> next byte -> count
            for gram, n in model[lang].items():
                for start in range(len(gram)):
                    tree[gram[start:-1]][gram[-1]] += n
            self.trees.append({context: (sum(c.values()) + len(c), len(c), c) for context, c in tree.items()})
        self.known: dict[bytes, np.ndarray] = {}
        self.table = WordTable(2 * len(self.languages), self._measures)

    def _byte(self, tree: dict, window: bytes) -> float:
        bits = 0.0
        for start in range(len(window)):
            if (node := tree.get(window[start:-1])) is not None:
                total, escape, counts = node
                if seen := counts.get(window[-1]):
                    return bits - math.log2(seen / total)
                bits -= math.log2(escape / total)
        return bits + 8.0

    def _word(self, word: bytes) -> np.ndarray:
        total = np.zeros(len(self.languages))
        for window in _windows(word):
            if (bits := self.known.get(window)) is None:
                if len(self.known) >= 300_000:
                    self.known.clear()
                bits = self.known[window] = np.array([self._byte(t, window) for t in self.trees])
            total += bits
        return total

    def _measures(self, word: bytes) -> np.ndarray:
        bits = self._word(word)
        return np.concatenate((bits, (bits - 8 * len(word)) * (_LETTERS.fullmatch(word) is not None)))

    def __call__(self, text: bytes) -> np.ndarray:
        """For each language the text's bits, and by how much its words of letters exceed their plain bytes."""
        return self.table.totals(text.lower().split()).reshape(2, -1)


def identify(docs: DataFrame, model: dict[str, dict[bytes, int]]) -> DataFrame:
    """(doc_id, lang_pred, score, surplus_bits) for every row of ``docs`` (doc_id, text), repeated ones too.

    ``lang_pred`` is the language with the shortest code for the whole text and
    ``score`` its probability if all languages are equally likely beforehand.
    ``surplus_bits`` is by how much that code of its words is longer than their
    plain bytes: negative in learned languages, high in all others, near 0 in very
    short texts.  Texts that are NULL or hold no letter, and all texts if the model
    knows no language, get 'und' with score 0 and surplus 0.
    """
    ship_package(docs.sparkSession)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = CodeLengths(model)
        for batch in batches:
            found = []
            for (text,) in columns(batch, "text"):
                if not lengths.languages or next(filter(str.isalpha, text or ""), None) is None:
                    found.append((UNKNOWN, 0.0, 0.0))
                    continue
                bits, surplus = lengths(text.encode())
                best = int(bits.argmin())
                found.append((lengths.languages[best], 1 / float(np.exp2(np.maximum(bits[best] - bits, -1000)).sum()),
                              surplus[best]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([x[0] for x in found], pa.string()),
                                              *(pa.array([x[i] for x in found], pa.float64()) for i in (1, 2))],
                                             ["doc_id", "lang_pred", "score", "surplus_bits"])

    return docs.select("doc_id", "text").mapInArrow(step, "doc_id long, lang_pred string, score double, "
                                                          "surplus_bits double")
