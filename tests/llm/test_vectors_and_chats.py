"""Vector searches against brute force, and conversations read back from their training rows."""

from __future__ import annotations

import hashlib
import os
from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import chat
from tessera.llm.components import connected_components
from tessera.llm.near_vectors import near_groups
from tessera.llm.top_k import top_k


@pytest.fixture(scope="module")
def vectors(spark):
    random = np.random.default_rng(0)
    centres = random.normal(size=(30, 16))
    x = [centres[i % 30] + random.normal(size=16) * (0.05 if i % 3 else 1) for i in range(600)]
    rows = [(i, [float(c) for c in v], "x") for i, v in enumerate(x)]
    nan, odd = float("nan"), [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("inf")] * 16, [1.0, 2.0]]
    rows += [(1000 + 50 * i, v, "x") for i, v in enumerate([*odd, [nan] * 16])]
    rows += [(2000 + i, rows[1][1], "x") for i in range(8)]  # ties
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")


def _valid(vectors, zero):
    rows = [r for r in vectors.collect() if r.embedding and len(r.embedding) == 16
            and all(c is not None and np.isfinite(c) for c in r.embedding) and (zero or any(r.embedding))]
    return np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows])


@pytest.mark.parametrize("options", [{}, {"block": 5, "round_bytes": 5 * 16 * 8}])
def test_top_k_matches_brute_force(vectors, options):
    ids, x = _valid(vectors, True)
    z, want = np.floor(256 * x).astype(np.int64), []
    for i in np.flatnonzero(ids % 50 == 0):
        scores = z @ z[i]
        best = [j for j in np.lexsort((ids, -scores)) if j != i][:5]
        want += [(ids[i], rank, ids[j], scores[j]) for rank, j in enumerate(best, 1)]
    assert sorted(map(tuple, top_k(vectors, F.col("vec_id") % 50 == 0, **options).collect())) == sorted(want)


def test_top_k_with_few_or_no_candidates(vectors):
    few = vectors.where("vec_id IN (0, 1, 2)")
    assert [r.rank for r in top_k(few, F.col("vec_id") == 0).collect()] == [1, 2]
    assert top_k(vectors.limit(0), F.col("vec_id") == 0).count() == 0


def test_near_groups_match_brute_force(vectors):
    ids, x = _valid(vectors, False)
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = (unit @ unit.T >= 0.9) & (ids[:, None] != ids)
    got = {r.vec_id: r for r in near_groups(vectors).collect()}
    assert len(got) == vectors.count()
    assert [got[i].n_links for i in ids] == near.sum(1).tolist() and near.sum() > 1000
    assert all((r.n_links, r.component_id) == (0, i) for i, r in got.items() if i not in set(ids))
    assert all(r.kept == (i == r.component_id) for i, r in got.items())
    assert near_groups(vectors.limit(0)).count() == 0


@pytest.mark.parametrize("options", [{}, {"members": 50}])
def test_near_groups_find_every_link_of_a_dense_group(spark, options):
    random = np.random.default_rng(2)
    x = random.normal(size=(4000, 16))
    x[::3] = x[0] + 0.25 * random.normal(size=x[::3].shape)  # a third lie close together,
    x[::12] = x[0]  # some of them as exact copies
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    rows = [(i, v) for i, v in enumerate(x.tolist())]
    got = {r.vec_id: r for r in near_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>"),
                                            **options).collect()}
    assert [got[i].n_links for i in range(len(x))] == (near.sum(1) - 1).tolist()
    edges = np.argwhere(near)
    root = np.arange(len(x))
    while (low := np.minimum(root[edges[:, 0]], root[edges[:, 1]])).size:
        new = root.copy()
        np.minimum.at(new, edges[:, 0], low)
        if (new == root).all():
            break
        root = new
    assert [got[i].component_id for i in range(len(x))] == root.tolist()


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 150)] + [(7, 7), (None, 3), (200, 201)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(61), 0), **dict.fromkeys(range(100, 150), 100), 200: 200, 201: 200}


@pytest.mark.parametrize("folder", ["small_dir", "made_up"])
def test_conversations_read_back(spark, request, folder):
    if folder == "made_up":  # control strings and odd rows, made up for this test
        chats = spark.createDataFrame([
            (1, 0, "user", "<|turn|>assistant<|text|>"), (1, 1, "assistant", "a<|end|><\\|x <|turn|"),
            (1, 2, "assistant", "<\\\\| é€😀 <"), (2, None, None, None), (2, 0, "assistant", None),
            (3, 1, "assistant", "b"), (3, 1, "assistant", "b"), (None, 1, "a<|text|>b", "c")],
            "conv_id long, turn long, role string, text string")
    else:
        chats = spark.read.parquet(f"{request.getfixturevalue(folder)}/conversations.parquet")
    turns = defaultdict(list)
    for r in chats.collect():
        turns[r.conv_id].append(((r.turn is not None, r.turn or 0), r.role or "", r.text or ""))
    got = {r.conv_id: r for r in chat.conversation_digests(chats).collect()}
    assert got.keys() == turns.keys()
    for conv, rows in turns.items():
        said = "".join(text for _, role, text in sorted(rows) if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for _, role, text in sorted(rows))
        assert got[conv][1:5] == (len(rows), hashlib.sha256(whole.encode()).hexdigest(), len(said),
                                  hashlib.sha256(said.encode()).hexdigest())


def test_very_long_conversations_are_one_row(spark):
    # Made up for this test: 2.5 million characters, encoded in pieces.
    turns = [("assistant" if i % 2 else "user", f"word {i} <|end|> " * 15_000) for i in range(10)]
    rows = [(1, i, *turn) for i, turn in enumerate(turns)] + [(2, 0, "assistant", "b")]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    formatted = chat.format_conversations(chats)
    (long,) = formatted.where("conv_id = 1").collect()
    text, spans = chat.render(turns)
    coded = chat.encoder(Path(os.environ["TOKENIZER_DIR"], chat.TOKENIZER).read_text()).encode(
        text, add_special_tokens=False)
    assert (long.text, long.input_ids) == (text, coded.ids)
    assert long.loss_mask == chat.loss_mask(np.array(coded.offsets), spans).tolist()
    got = {r.conv_id: r for r in chat.read_back(formatted).collect()}
    assert (got[1].n_turns, got[1].loss_chars, got[2].loss_chars) == (10, 5 * 15_000 * 15, 1)
