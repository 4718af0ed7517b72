"""Frequent item sets and rules against brute-force enumeration."""

from __future__ import annotations

import itertools
import random

import pytest

from tessera.operators.baskets import association_rules, closed_itemsets, frequent_itemsets, recommend_from_rules


def _baskets(spark, rows):
    return spark.createDataFrame([(str(i), sorted(set(b))) for i, b in enumerate(rows)], "invoice string, items array<string>")


def test_single_basket_gives_seven_sets_and_twelve_rules(spark):
    sets = frequent_itemsets(_baskets(spark, [["1", "2", "3"]]), 0.5)
    assert sets.count() == 7
    rules = association_rules(sets).collect()
    assert len(rules) == 12
    assert all(r.confidence == 1.0 and r.lift == 1.0 and r.conviction is None for r in rules)


def test_itemsets_and_rules_match_brute_force(spark):
    rng = random.Random(3)
    items = [f"p{i}" for i in range(8)]
    rows = [rng.sample(items, rng.randint(1, 5)) for _ in range(60)] + [["p0", "p1"]] * 5
    min_support = 0.08
    n = len(rows)
    support = {}
    for size in range(1, 9):
        for combo in itertools.combinations(sorted(items), size):
            c = sum(1 for b in rows if set(combo) <= set(b)) / n
            if c >= min_support:
                support[combo] = c
    got = {tuple(r.items): r.support for r in frequent_itemsets(_baskets(spark, rows), min_support).collect()}
    assert got.keys() == support.keys()
    assert all(abs(got[k] - support[k]) < 1e-12 for k in got)
    rules = association_rules(frequent_itemsets(_baskets(spark, rows), min_support)).collect()
    want = 0
    for s in support:
        if len(s) >= 2:
            want += 2 ** len(s) - 2
    assert len(rules) == want
    for r in rules:
        a, c = tuple(r.antecedents), tuple(r.consequents)
        s = tuple(sorted(a + c))
        assert abs(r.support - support[s]) < 1e-12
        assert abs(r.confidence - support[s] / support[a]) < 1e-12
        assert abs(r.lift - support[s] / support[a] / support[c]) < 1e-9


def test_recommendations_take_best_lift_then_item(spark):
    rules = spark.createDataFrame([
        (["a"], ["b"], 2.0), (["a", "c"], ["d", "e"], 3.0), (["c"], ["b"], 3.0), (["c"], ["a"], 3.0)],
        "antecedents array<string>, consequents array<string>, lift double")
    got = {(r.stock_code, r.rank): (r.recommended, r.lift) for r in recommend_from_rules(rules, 2).collect()}
    assert got[("a", 1)] == ("d", 3.0) and got[("a", 2)] == ("b", 2.0)
    assert got[("c", 1)] == ("a", 3.0) and got[("c", 2)] == ("b", 3.0)


@pytest.mark.parametrize("branch_baskets", [20_000, 12, 0])
def test_closed_sets_tell_the_support_of_every_set(spark, branch_baskets):
    rng = random.Random(5)
    items = ["", " ", "a", "b", "ab", "é", "c", "d"]
    rows = [rng.sample(items, rng.randint(0, 6)) for _ in range(70)] + [["a", "b"]] * 6 + [["c", "d", "é"]] * 4
    baskets = [frozenset(b) for b in rows]
    support = {frozenset(c): sum(set(c) <= b for b in baskets) for k in range(1, 9) for c in itertools.combinations(items, k)}
    support = {s: n for s, n in support.items() if n >= 3}
    want = {s: n for s, n in support.items() if not any(s < t and m == n for t, m in support.items())}
    got = closed_itemsets(_baskets(spark, rows), 3 / len(rows), branch_baskets).collect()
    assert {frozenset(r.items): r.baskets for r in got} == want and len(got) == len(want)
    assert all(r.items == sorted(r.items) and r.size == len(r.items) and r.support == r.baskets / len(rows) for r in got)
    assert all(max(r.baskets for r in got if s <= set(r.items)) == n for s, n in support.items())


def test_closed_sets_of_single_baskets_and_of_none(spark):
    got = closed_itemsets(_baskets(spark, [["1", "2", "3"], ["1", "2", "3", "4"], ["1"] + [str(i) for i in range(100, 160)]]), 0.01)
    assert sorted((r.size, r.baskets) for r in got.collect()) == [(1, 3), (3, 2), (4, 1), (61, 1)]
    assert closed_itemsets(_baskets(spark, []), 0.01).count() == 0
