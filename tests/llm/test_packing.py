"""Packing needs no more sequences than best-fit, and words encode as the tokenizer does."""

from __future__ import annotations

import os

import numpy as np
import pytest

from tessera.llm import mixing, packing

_random = np.random.default_rng(2)
MIXES = {
    "just over half": _random.integers(2000, 2101, 3000),
    "thirds": _random.integers(1300, 1450, 3000),
    "long tail": np.minimum(_random.pareto(1.1, 5000) * 60 + 2, 4096).astype(int),
    "short": _random.integers(1, 60, 4000),
    "two sizes": _random.choice([1365, 2731], 3000),
    "nearly full": _random.integers(3900, 4097, 1000),
    "even": _random.integers(1, 4097, 4000),
    "one": np.array([4096]),
    "copies": np.array([700] * 5001),
    "normal": np.clip(_random.normal(900, 300, 4000), 1, 4096).astype(int),
}


def _best_fit_decreasing(lengths, size):
    space = []
    for length in sorted(lengths.tolist(), reverse=True):
        fitting = [(s, i) for i, s in enumerate(space) if s >= length]
        if fitting:
            space[min(fitting)[1]] -= length
        else:
            space.append(size - length)
    return len(space)


@pytest.mark.parametrize("name", MIXES)
def test_no_more_sequences_than_best_fit(name):
    lengths = {int(k): int(n) for k, n in zip(*np.unique(MIXES[name], return_counts=True))}
    packed = packing.pack_histogram(lengths, 4096)
    used: dict = {}
    for held, n in packed:
        assert sum(held) <= 4096
        for length in held:
            used[length] = used.get(length, 0) + n
    assert used == lengths
    assert sum(n for _, n in packed) <= _best_fit_decreasing(MIXES[name], 4096)


def test_words_encode_as_the_tokenizer_does():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)) as f:
        table = packing._WordIds(f.read())
    text = "Straße, naïve ÀÉÎÕÜ ÿþð Œuvre l'été can't DON'T x×y ÷ À! ǅ İstanbul ﬁn été word word. 12,5 éé:é " * 2
    ids = np.frombuffer(packing.token_ids(text, table), "<u4").tolist()
    assert ids == table.tokenizer.encode(text, add_special_tokens=False).ids + [packing.END]


def test_a_source_without_words_takes_nothing(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "a"), (3, "two words", "b"), (4, "and three more", None)],
                                 "doc_id long, text string, source string")
    got = {r.doc_id: r for r in mixing.mix(docs).collect()}
    assert len(got) == 4 and [(got[i].target, got[i].taken) for i in (1, 2)] == [(0.0, 0), (0.0, 0)]
    assert got[3].taken > 0


def test_stretches_are_packed_apart_and_in_order(spark):
    docs = spark.createDataFrame([(i % 50, "word " * (i % 90), i // 40) for i in range(200)], "doc_id long, text string, of int")
    got = packing.pack(docs, size=64, with_ids=True, stretch="of").collect()
    texts = {(r.doc_id, len(r.text.split())): r.of for r in docs.collect()}
    assert len({r.row for r in got}) == 200
    rows: dict = {}
    for r in got:
        rows.setdefault(r.row, []).append(r)
    stretch = {row: texts[p[0].doc_id, sum(r.length for r in p) - 1] for row, p in rows.items()}
    sequences: dict = {}
    for r in got:
        sequences.setdefault(r.sequence_id, set()).add(stretch[r.row])
    assert all(len(s) == 1 for s in sequences.values())
    order = [min(sequences[s]) for s in sorted(sequences)]
    assert order == sorted(order) and set(order) == set(range(5)) and sorted(sequences) == list(range(len(order)))


def test_stretches_follow_the_written_order(spark, tmp_path):
    docs = spark.range(1000).selectExpr("id AS doc_id", "'x' AS text").repartitionByRange(40, "doc_id")
    docs.write.parquet(str(tmp_path / "docs"))
    got = mixing.with_stretches(spark.read.parquet(str(tmp_path / "docs")), 8).orderBy("doc_id").collect()
    parts = [r.stretch for r in got]
    assert len(parts) == 1000 and parts == sorted(parts) and set(parts) == set(range(8))
