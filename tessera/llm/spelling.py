"""Group spelling variants: frequent words one edit apart, led by a much more frequent form.

The frequent words of a corpus form a minimal acceptor, a graph in which words
share beginnings and ends.  Reading it twice at once with one letter inserted,
deleted or replaced in between gives all pairs that are one edit apart.  Words one
edit apart have their first or their last half in common, so the acceptor is built
and composed in parts that start from such a half, and never as a whole.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import combinations, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import columns
from tessera.session import ship_package, work_path, write_table

RUN = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")  # a to z and U+00C0 to U+00FF in UTF-8
HELD_WORDS = 200_000  # words counted in a task before they are handed on
LARGEST_PART = 20_000  # words of one part; larger parts are divided
KEY = ["shorter", "head", "tail"]


class Acceptor:
    """Minimal acyclic acceptor of sorted words; states with the same continuations are one state.

    ``arcs[s]`` maps letters to states and ``final[s]`` tells whether a word may end in s."""

    def __init__(self, words: Iterable[str]):
        self.arcs: list[dict[str, int]] = []
        self.final: list[bool] = []
        known: dict[tuple, int] = {}
        path: list[list] = [[False, {}]]  # states that may still grow: [final, arcs]

        def close(depth: int) -> None:
            while len(path) > depth + 1:
                final, arcs = path.pop()
                state = known.setdefault((final, *arcs.items()), len(self.arcs))
                if state == len(self.arcs):
                    self.arcs.append(arcs)
                    self.final.append(final)
                path[-1][1][last[len(path) - 1]] = state

        last = ""
        for word in words:
            same = 0
            for a, b in zip(last, word):
                if a != b:
                    break
                same += 1
            close(same)
            path += [[False, {}] for _ in word[same:]]
            path[-1][0] = True
            last = word
        close(0)
        self.start = len(self.arcs)
        self.arcs.append(path[0][1])
        self.final.append(path[0][0])
        self._common: dict[tuple[int, int], list[str]] = {}

    def paths(self, start: int) -> Iterator[tuple[str, int]]:
        """Every way on from a state: (letters read, state reached)."""
        open_ = [("", start)]
        while open_:
            read, state = open_.pop()
            yield read, state
            open_ += [(read + letter, to) for letter, to in self.arcs[state].items()]

    def common(self, a: int, b: int) -> list[str]:
        """All ends of words that can be read from both states."""
        waiting = [(a, b)]
        while waiting:
            pair = s, t = waiting[-1]
            if pair not in self._common:
                if s == t:
                    self._common[pair] = [read for read, state in self.paths(s) if self.final[state]]
                else:
                    shared = [(letter, (to, self.arcs[t][letter])) for letter, to in self.arcs[s].items() if letter in self.arcs[t]]
                    missing = [p for _, p in shared if p not in self._common]
                    if missing:
                        waiting += missing
                        continue
                    self._common[pair] = [""] * (self.final[s] and self.final[t]) + [
                        letter + end for letter, p in shared for end in self._common[p]]
            waiting.pop()
        return self._common[a, b]

    def one_edit_pairs(self) -> set[tuple[str, str]]:
        """All pairs of accepted words one edit apart, each once.

        The composition with a one-edit transducer: both copies read the same
        letters up to a state, one edit parts them, and both read a common end."""
        found = set()
        for read, state in self.paths(self.start):
            arcs = self.arcs[state].items()
            for (a, to_a), (b, to_b) in combinations(arcs, 2):
                found.update((read + a + end, read + b + end) for end in self.common(to_a, to_b))
            for a, to in arcs:
                found.update((read + a + end, read + end) for end in self.common(to, state))
        return {(min(p), max(p)) for p in found}


def word_counts(docs: DataFrame, min_length: int = 1) -> DataFrame:
    """(word, n): how often each run of letters from A-Z, a-z and U+00C0 to U+00FF occurs in all texts.

    Only A-Z are lower-cased.  NULL and empty texts have no words."""
    ship_package(docs.sparkSession)
    schema = pa.schema([("word", pa.string()), ("n", pa.int64())])

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def handed_on() -> pa.RecordBatch:
            words = [(w.decode(), n) for w, n in counts.items()]
            kept = [(w, n) for w, n in words if len(w) >= min_length]
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array([w for w, _ in kept], pa.string()),
                                               pa.array([n for _, n in kept], pa.int64())], schema=schema)

        for batch in batches:
            for text, in columns(batch, "text"):
                counts.update(map(itemgetter(0), RUN.finditer((text or "").encode().lower())))
                if len(counts) >= HELD_WORDS:
                    yield handed_on()
        yield handed_on()

    return docs.select("text").mapInArrow(step, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _halved(parts: DataFrame) -> DataFrame:
    """Deal the words of each part into smaller ones, so that every pair still meets in one.

    The words of a part share ``head`` and ``tail``.  Of the ``shorter`` letters of
    a pair's shorter word, ``open`` lie between.  One edit leaves at least one half
    of these unchanged, which makes the head or the tail longer."""
    head, tail = F.length("head"), F.length("tail")
    open_ = F.col("shorter") - head - tail
    half = F.floor(open_ / 2).cast("int")

    def with_ends(first: Column, last: Column) -> Column:
        return F.struct(F.left("word", first).alias("head"), F.right("word", last).alias("tail"))

    ends = F.explode(F.array(with_ends(head + half, tail), with_ends(head, tail + open_ - half)))
    return parts.select("word", "n", "shorter", ends.alias("ends")).select("word", "n", "shorter", "ends.head", "ends.tail")


def parts_by_halves(words: DataFrame) -> DataFrame:
    """(word, n, shorter, head, tail): parts in which each pair of ``words`` one edit apart meets.

    Words of length L take part as the shorter and as the longer word of a pair.
    Parts of more than 20,000 words are divided again, at the latest until two
    letters are open, which bounds a part whatever the words are."""
    spark = words.sparkSession
    length = F.length("word")
    parts = _halved(words.select("word", "n", F.explode(F.array(length - 1, length)).alias("shorter"),
                                 F.lit("").alias("head"), F.lit("").alias("tail")))
    while True:
        parts = write_table(parts, work_path(spark, "parts"))
        large = (parts.groupBy(*KEY).count().where(F.col("count") > LARGEST_PART)
                 .where(F.col("shorter") - F.length("head") - F.length("tail") >= 2).select(*KEY))
        if large.isEmpty():
            return parts
        parts = parts.join(large, KEY, "left_anti").unionByName(_halved(parts.join(large, KEY, "left_semi")))


def one_edit_pairs(words: DataFrame) -> DataFrame:
    """All pairs (a, n_a, b, n_b) of distinct ``words`` (word, n) that differ by one letter more, less or replaced."""
    ship_package(words.sparkSession)
    names = ["a", "n_a", "b", "n_b"]
    schema = pa.schema(list(zip(names, [pa.string(), pa.int64()] * 2)))

    def pairs(rows: list[tuple[str, int]], shorter: int, head: str, tail: str) -> Iterator[tuple]:
        counts = {word[len(head):len(word) - len(tail)]: n for word, n in rows}
        for a, b in Acceptor(sorted(counts)).one_edit_pairs():
            if min(len(a), len(b)) + len(head) + len(tail) == shorter:
                first, second = sorted([(head + a + tail, counts[a]), (head + b + tail, counts[b])])
                yield *first, *second

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in columns(batch, *KEY, "word", "n"))
        found: list[tuple] = []
        for key, part in groupby(rows, itemgetter(0, 1, 2)):
            words_ = [(word, n) for *_, word, n in part]
            if len(words_) > 1:
                found += pairs(words_, *key)
            if len(found) >= 10_000:
                yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in found], schema)
                found = []
        yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in found], schema)

    return (parts_by_halves(words).repartition(*KEY).sortWithinPartitions(*KEY)
            .mapInArrow(step, "a string, n_a long, b string, n_b long").distinct())


def roots(forms: DataFrame, longest: int) -> DataFrame:
    """(word, root): where the links (word, form) lead in the end, over at most ``longest`` of them."""
    spark = forms.sparkSession
    table = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(longest, 1)))):  # each pass doubles the links covered
        table = write_table(table, work_path(spark, "roots"))
        further = table.select(F.col("word").alias("root"), F.col("root").alias("further"))
        table = table.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return table


def variants(docs: DataFrame, min_length: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """Every word of at least ``min_length`` letters and ``min_count`` occurrences with its form and root.

    ``form`` is the most frequent word one edit away (ties: first in code-point
    order) if it is at least ``ratio`` times as frequent, else NULL; ``root`` is
    where forms lead in the end, the word itself if it has none.  Also n,
    n_near (words one edit away) and form_n.  A table without texts gives an
    empty result; other columns of ``docs`` are not read.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2, so that forms can't lead in a circle")
    spark = docs.sparkSession
    words = write_table(word_counts(docs, min_length).where(F.col("n") >= min_count), work_path(spark, "words"))
    pairs = one_edit_pairs(words)
    both = pairs.select(F.explode(F.array(
        F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("n_b").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("n_a").alias("near_n")))).alias("e")).select("e.*")
    best = both.groupBy("word").agg(F.count("*").alias("n_near"),
                                    F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    led = -F.col("best.less") >= ratio * F.col("n")
    linked = write_table(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(led, F.col("best.near")).alias("form"),
        F.when(led, -F.col("best.less")).alias("form_n")), work_path(spark, "forms"))
    most = words.agg(F.max("n")).first()[0] or 1
    found = roots(linked.where("form IS NOT NULL"), 1 + int(math.log(most, ratio)))
    return linked.join(found, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
