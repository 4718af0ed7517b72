"""Pack tokenised documents into sequences of a fixed length.

Lengths are the only thing that packing depends on, so it is decided on their
histogram, whose size is the sequence length whatever the number of documents.
Patterns of a few documents that fill a sequence are repeated as often as a
non-negative least-squares fit to the histogram says; what rounding leaves over is
packed best-fit, longest first.  Each document then finds its place by its number
in the order of lengths.
"""

from __future__ import annotations

import functools
import os
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.sharding import numbered
from tessera.llm.words import columns
from tessera.session import ship_package, work_path, write_table

TOKENIZER = "word_bpe_49k.json"
END = 1  # id that closes every document
PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long, row long"
_PLAIN = re.compile(r"([A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u00FF]+)([.,;:!?]?)")
# Byte-level tokenizers write bytes without a visible character as the code points from 256 on.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
_BYTES = {b: 256 + i for i, b in enumerate(_HIDDEN)}


class _WordIds(dict):
    """Token ids (as little-endian bytes) of each distinct stretch between blanks.

    The tokenizer lower-cases texts and splits them at white space and between
    letters and punctuation, so stretches and their parts encode independently.
    A word of lower-case letters is a part by itself, which the model can encode
    without those steps.
    """

    def __init__(self, spec: str, capacity: int = 600_000):
        from tokenizers import Tokenizer
        super().__init__()
        self.tokenizer, self.capacity = Tokenizer.from_str(spec), capacity
        self.model = self.tokenizer.model

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.capacity:
            self.clear()
        plain = _PLAIN.fullmatch(word)
        if plain and (plain[2] or not word.islower()):
            ids = self[plain[1].lower()] + (self[plain[2]] if plain[2] else b"")
        elif plain:
            letters = word if word.isascii() else word.encode().decode("latin-1").translate(_BYTES)
            ids = np.array([token.id for token in self.model.tokenize(letters)], "<u4").tobytes()
        else:
            ids = np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = ids
        return ids


@functools.lru_cache(1)
def _word_ids(spec: str) -> _WordIds:
    return _WordIds(spec)


def token_ids(text: str | None, table: dict) -> bytes:
    """The text's ids followed by the end id, as little-endian 32-bit numbers."""
    words = (text or "").replace("\n", " ").split(" ")
    return b"".join(map(table.__getitem__, words)) + END.to_bytes(4, "little")


def pieces(docs: DataFrame, tokenizer_dir: str | None, size: int, with_ids: bool = False) -> DataFrame:
    """Every row of ``docs`` (doc_id, text, row, stretch) cut into pieces of at most ``size`` tokens."""
    spec = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER).read_text()
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "row", "stretch", *["ids"] * with_ids]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), *[pa.binary()] * with_ids]

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _word_ids(spec)
        for batch in batches:
            rows = []
            for doc_id, text, row, stretch in columns(batch, "doc_id", "text", "row", "stretch"):
                data = token_ids(text, table)
                for i, at in enumerate(range(0, len(data), 4 * size)):
                    own = data[at:at + 4 * size]
                    rows.append((doc_id, i, at // 4, len(own) // 4, zlib.crc32(own), row, stretch, own))
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names)

    return docs.mapInArrow(step, PIECE + ", stretch int" + ", ids binary" * with_ids)


def nnls(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 with the smallest |a x - b|, by the active-set method."""
    x = np.zeros(a.shape[1])
    used = np.zeros(len(x), bool)
    for _ in range(3 * len(x)):
        gain = np.where(used, -np.inf, a.T @ (b - a @ x))
        if gain.max() <= 1e-9 * max(1.0, np.abs(b).max()):
            break
        used[gain.argmax()] = True
        while used.any():
            fit = np.zeros(len(x))
            fit[used] = np.linalg.lstsq(a[:, used], b, rcond=None)[0]
            low = used & (fit <= 0)
            if not low.any():
                x = fit
                break
            x += np.min(x[low] / np.maximum(x[low] - fit[low], 1e-300)) * (fit - x)
            used &= (x > 1e-12) & ~(low & (x <= 1e-12))
            x[~used] = 0
    return x


def patterns(units: int, most: int = 4) -> list[tuple[int, ...]]:
    """All descending tuples of at most ``most`` positive numbers that sum to ``units``."""
    def parts(left: int, top: int, slots: int) -> Iterator[tuple[int, ...]]:
        if not left:
            yield ()
        elif slots:
            for first in range(min(left, top), 0, -1):
                if first * slots < left:
                    break
                for rest in parts(left - first, first, slots - 1):
                    yield (first, *rest)
    return list(parts(units, units, most))


class _Room:
    """Open sequences as (lengths held, how many such), found by their free space."""

    def __init__(self, size: int):
        self.size, self.groups, self.free = size, [[] for _ in range(size + 1)], np.zeros(size + 1, bool)

    def put(self, held: tuple[int, ...], n: int) -> None:
        space = self.size - sum(held)
        self.groups[space].append((held, n))
        self.free[space] = True

    def take(self, length: int) -> tuple[tuple[int, ...], int] | None:
        """The sequences with the least space for ``length``."""
        space = length + int(self.free[length:].argmax())
        if not self.free[space]:
            return None
        found = self.groups[space].pop()
        self.free[space] = bool(self.groups[space])
        return found

    def all(self) -> list[tuple[tuple[int, ...], int]]:
        return [x for group in self.groups for x in group]


def best_fit(left: np.ndarray, room: _Room) -> list[tuple[tuple[int, ...], int]]:
    """Put what is ``left`` of each length into the fullest sequences that can hold it, longest first."""
    size, left = room.size, left.copy()
    for length in range(size, 0, -1):
        while left[length]:
            if found := room.take(length):
                held, n = found
                times = min(n, int(left[length]))
                if n > times:
                    room.put(held, n - times)
                room.put((*held, length), times)
            else:
                fit = min(size // length, int(left[length]))
                times = int(left[length]) // fit
                room.put((length,) * fit, times)
                times *= fit
            left[length] -= times
    return room.all()


def by_patterns(left: np.ndarray, size: int, units: int) -> list[tuple[tuple[int, ...], int]]:
    """Repeat fitted patterns of up to four lengths, then pack the rest best-fit.

    Patterns are fitted in ``units`` steps of length.  Each takes the longest
    piece left in its first step, and then the longest that leave room for the
    shortest pieces of the steps to come."""
    left, width = left.copy(), -(-size // units)
    bins = -(-np.arange(size + 1) // width)
    known = patterns(size // width) if size >= width else []
    a = np.zeros((bins[-1], len(known)))
    for j, pattern in enumerate(known):
        for b in pattern:
            a[b - 1, j] += 1
    repeats = np.floor(nnls(a, np.bincount(bins, left)[1:]) + 1e-6).astype(int) if left.sum() else []
    room = _Room(size)

    def longest(most: int, taken: Counter) -> int:
        for at in np.flatnonzero(left[:most + 1])[::-1]:
            if left[at] > taken[at]:
                return int(at)
        return 0

    for j in np.flatnonzero(repeats):
        n = repeats[j]
        while n > 0:
            taken, space = Counter(), size
            for i, b in enumerate(known[j]):
                later = sum((c - 1) * width + 1 for c in known[j][i + 1:])
                length = longest(min(b * width, space) if i == 0 else space - later, taken)
                if length <= (b - 1) * width:  # a step has run out: the rest of the pattern alone would waste a sequence
                    break
                taken[length] += 1
                space -= length
            else:
                times = int(min(n, *(left[x] // k for x, k in taken.items())))
                for x, k in taken.items():
                    left[x] -= times * k
                room.put(tuple(sorted(taken.elements(), reverse=True)), times)
                n -= times
                continue
            break
    return best_fit(left, room)


def pack_histogram(lengths: dict[int, int], size: int, units: int = 64) -> list[tuple[tuple[int, ...], int]]:
    """Sequences as (lengths in order, how many such), using every length as often as given.

    Where rounding makes the patterns need more sequences than best-fit alone, the latter is taken."""
    left = np.zeros(size + 1, np.int64)
    for length, n in lengths.items():
        left[length] = n
    return min(by_patterns(left, size, units), best_fit(left, _Room(size)), key=lambda packed: sum(n for _, n in packed))


def _places(packed: list[tuple[tuple[int, ...], int]], lengths: dict[int, int], number: int, sequence: int) -> list[tuple[int, int, int]]:
    """(first number, first sequence, offset) for pieces that are numbered by length from ``number`` on."""
    rows, used = [], {}
    for length in sorted(lengths):
        used[length], number = number, number + lengths[length]
    for held, n in packed:
        offset = 0
        for length in held:
            rows.append((used[length], sequence, offset))
            used[length] += n
            offset += length
        sequence += n
    return rows


def pack(docs: DataFrame, tokenizer_dir: str | None = None, size: int = 4096, with_ids: bool = False,
         stretch: str | None = None) -> DataFrame:
    """Place every document of ``docs`` (doc_id, text) in sequences of at most ``size`` tokens.

    One row per piece: doc_id, piece, start, length, ids_crc32, row (a number
    that tells repeated documents apart), sequence_id and offset; ``with_ids``
    adds the ids as little-endian 32-bit numbers, so that a sequence is its
    pieces' ids in the order of their offsets.  Documents are cut only where they
    are longer than a sequence.  NULL texts are empty and hold the end id alone.
    Repeated rows are packed each.  ``stretch`` names an integer column of few
    values: no sequence mixes them, and sequences are numbered in their order.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"),
                       (F.col(stretch) if stretch else F.lit(0)).cast("int").alias("stretch"))
    cut = write_table(pieces(rows, tokenizer_dir, size, with_ids), work_path(spark, "pieces"))
    lengths: dict[int, dict[int, int]] = {}
    for part, length, n in cut.groupBy("stretch", "length").agg(F.count("*")).collect():  # one row per stretch and length
        lengths.setdefault(part, {})[length] = n
    places, number, sequences = [], 0, 0
    for _, held in sorted(lengths.items()):
        packed = pack_histogram(held, size)
        places += _places(packed, held, number, sequences)
        number, sequences = number + sum(held.values()), sequences + sum(n for _, n in packed)
    first, sequence, offset = np.array(sorted(places), np.int64).reshape(-1, 3).T
    kept = [c for c in cut.columns if c != "stretch"]
    ordered, _ = numbered(cut, ["stretch", "length", "doc_id", "piece"])

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(batch.schema.get_field_index("number")).to_numpy()
            at = np.searchsorted(first, own, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(batch.schema.get_field_index(c)) for c in kept),
                 pa.array(sequence[at] + own - first[at]), pa.array(offset[at])], [*kept, "sequence_id", "offset"])

    return ordered.select("row.*", "number").mapInArrow(
        step, PIECE + ", ids binary" * with_ids + ", sequence_id long, offset long")
