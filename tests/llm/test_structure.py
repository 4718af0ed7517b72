"""Conversation repair against an exhaustive search, and its texts."""

from __future__ import annotations

import functools
import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.llm import structure as S


def _exhaustive(symbols: bytes) -> tuple[int, str]:
    """The least (cost, letters) over all edits with at most three inserted turns in a row."""
    @functools.lru_cache(None)
    def best(at: int, state: int, inserted: int = 0) -> tuple[float, str]:
        found = [(0, "")] if at == len(symbols) and state in (S.START, S.ASSISTANT) else []
        if inserted < 3:
            cost, letters = best(at, S.FOLLOWS[state], inserted + 1)
            found.append((cost + 2, "I" + letters))
        if at < len(symbols):
            symbol = symbols[at]
            cost, letters = best(at + 1, state)
            found.append((cost + 3, "D" + letters))
            if symbol:
                role, late = "sua?"[(symbol - 1) // 2], (symbol - 1) % 2
                for letter, price, to in [("K", 0, S.KEPT.get((role, state))), ("R", 2, S.FOLLOWS[state])]:
                    if to is not None:
                        cost, letters = best(at + 1, to)
                        found.append((cost + price + late, letter + letters))
        return min(found, default=(float("inf"), ""))
    return best(0, S.START)


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.integers(0, S.SYMBOLS - 1), max_size=14))
def test_repair_is_the_cheapest_and_first_in_ascii_order(symbols):
    assert S.tables().repair(bytes(symbols)) == _exhaustive(bytes(symbols))


# made-up turns for the tests below
CHATS = [
    (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"),
    (2, 0, "system", "Be kind."), (2, 1, "user", "One?"), (2, 1, "user", "One?"), (2, 4, "assistant", "Two"),
    (3, 0, "assistant", "Alone."), (3, None, "user", " \t"), (3, 2, None, "Whose?"),
    (None, None, "user", "No id."), (4, 0, "user", None), (5, 0, "system", "Only this.\n"),
]


def _repair(spark, rows):
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)
    turns = S.in_order(chats)
    plans = S.plan_repairs(turns)
    texts = S.repaired(turns, plans)
    said: dict = {}
    for r in texts.collect():
        said.setdefault(r.conv_id, []).append((r.edit, r.role, r.text))
    return {r.conv_id: r for r in plans.collect()}, said, {r.conv_id: r.sha256 for r in S.digests(texts).collect()}


def test_faults_repairs_and_texts(spark):
    plans, said, digests = _repair(spark, CHATS)
    assert set(plans) == {1, 2, 3, 4, 5, None}
    assert tuple(plans[1])[1:] == (0, 0, 0, 0, 0, 0, "KK")
    assert tuple(plans[2])[1:] == (2, 0, 1, 1, 1, 4, "KKDK")
    assert tuple(plans[3])[1:] == (1, 1, 0, 0, 1, 3 + 2 + 2, "DRR")
    assert plans[4].audit == "D" and 4 not in said and plans[5].audit == "D"
    assert plans[None].audit == "IR" or plans[None].audit == "KI"
    assert said[3] == [("R", "user", "Alone."), ("R", "assistant", "Whose?")]
    assert said[None] == [("K", "user", "No id."), ("I", "assistant", "")]
    assert digests[1] == hashlib.sha256(b"user:Hi.\nassistant:Hello!").hexdigest()


def test_long_conversation_over_many_ranges(spark):
    rows = [(9, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(3001)]
    rows += [(i, 0, "user", "x.") for i in range(20, 40)]
    plans, said, _ = _repair(spark, rows)
    assert plans[9].cost == 2 and plans[9].audit == "K" * 3001 + "I"
    assert [t for _, _, t in said[9]] == [r[3] for r in rows[:3001]] + [""]


def test_empty_table(spark):
    plans, said, digests = _repair(spark, [])
    assert (plans, said, digests) == ({}, {}, {})
