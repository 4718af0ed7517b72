"""Spelling variants against a comparison of all pairs."""

from __future__ import annotations

from itertools import combinations, product

from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.llm import spelling


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _pairs(words):
    return {(a, b) for a, b in combinations(sorted(words), 2) if _one_edit(a, b)}


@settings(max_examples=500, deadline=None)
@given(st.sets(st.text("abé", max_size=7), max_size=40))
def test_composition_finds_all_pairs(words):
    acceptor = spelling.Acceptor(sorted(words))
    assert {read for read, s in acceptor.paths(acceptor.start) if acceptor.final[s]} == words
    assert acceptor.one_edit_pairs() == _pairs(words)


def test_states_with_the_same_continuations_are_one():
    acceptor = spelling.Acceptor(sorted("".join(w) for w in product("ab", repeat=8)))
    assert len(acceptor.arcs) == 9


def test_parts_lose_no_pair_even_when_divided(spark, monkeypatch):
    monkeypatch.setattr(spelling, "LARGEST_PART", 5)
    words = ["".join(w) for w in product("ab", repeat=6)] + ["".join(w) for w in product("ab", repeat=7)][::3] + ["zebraé", "zebra"]
    table = spark.createDataFrame([(w, 1) for w in words], "word string, n long")
    got = spelling.one_edit_pairs(table).collect()
    assert sorted((r.a, r.b) for r in got) == sorted(_pairs(words))


def test_forms_and_roots(spark):
    counts = {"colour": 700, "color": 100, "colours": 20, "coloxrs": 4, "colouxr": 130, "colouxrs": 24, "Élan": 9, "élans": 9}
    texts = [" ".join([w.capitalize() if w[0] == "c" else w] * n) for w, n in counts.items()] + [None, "", "12 !"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    got = {r.word: r for r in spelling.variants(docs, 4, 4).collect()}
    assert set(got) == set(counts)  # É keeps its case
    assert (got["color"].form, got["color"].root, got["color"].form_n) == ("colour", "colour", 700)
    assert (got["colouxr"].form, got["colouxrs"].form, got["colouxrs"].root) == ("colour", "colouxr", "colour")
    assert (got["coloxrs"].form, got["coloxrs"].root) == ("colours", "colour") or got["coloxrs"].form == "colouxrs"
    assert got["colour"].form is None and got["colour"].root == "colour" and got["colour"].n_near == 3
    assert (got["élans"].form, got["élans"].n_near, got["élans"].form_n) == (None, 0, None)


def test_no_words(spark):
    docs = spark.createDataFrame([(1, None)], "doc_id long, text string")
    assert spelling.variants(docs).collect() == []


def test_very_long_words(spark):
    long = "ab" * 3000
    docs = spark.createDataFrame([(1, f"{long} " * 5 + f"{long}c " * 25)], "doc_id long, text string")
    got = {len(r.word): r for r in spelling.variants(docs).collect()}
    assert got[6000].form == long + "c" and got[6001].form is None
