"""Repair the turn structure of conversations with the fewest edits.

A well-formed conversation is empty, or an optional system turn followed by pairs
of a user's and an assistant's turn.  What it still costs to finish a conversation
depends only on the state reached: nothing yet, after the system, the user or the
assistant.  These four costs, less their minimum, take few different values, so a
table can hold the step over every possible block of turns (the method of the Four
Russians).  Blocks are looked up from the last to the first; then each block is
expanded again to read off the edits from the front.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import columns
from tessera.session import ship_package, work_path, write_table

BLOCK = 4  # turns a table entry covers
START, SYSTEM, USER, ASSISTANT = range(4)  # states, by the role kept last
FOLLOWS = (USER, USER, ASSISTANT, USER)  # the state after a turn whose role can be chosen
KEPT = {("s", START): SYSTEM, ("u", START): USER, ("u", SYSTEM): USER, ("u", ASSISTANT): USER, ("a", USER): ASSISTANT}
ROLES = {USER: "user", ASSISTANT: "assistant"}
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1  # costs; a turn that stays costs nothing
UNUSABLE = 0  # symbol of a turn that has to go; others are 1 + 2 * role + (1 if truncated)
INITIALS = "sua?"
SYMBOLS = 1 + 2 * len(INITIALS)
WHITESPACE = " \t\n\x0b\x0c\r"


def _choices(symbol: int, state: int) -> Iterator[tuple[str, int, int]]:
    """(edit, cost, next state) for one turn, in the order of the edits' letters."""
    yield "D", DELETE, state
    if symbol != UNUSABLE:
        role, late = divmod(symbol - 1, 2)
        kept = KEPT.get((INITIALS[role], state))
        if kept is not None:
            yield "K", TRUNCATED * late, kept
        yield "R", REROLE + TRUNCATED * late, FOLLOWS[state]


def _with_inserts(costs: list[float]) -> list[float]:
    """Costs per state if turns may be inserted first; two in a row are enough."""
    for _ in range(2):
        costs = [min(c, INSERT + costs[FOLLOWS[q]]) for q, c in enumerate(costs)]
    return costs


class Tables:
    """Steps over single turns and over blocks, for every normalised cost vector."""

    def __init__(self) -> None:
        final = tuple(_with_inserts([0, float("inf"), float("inf"), 0]))
        self.vectors, number, steps = [final], {final: 0}, []
        for after in self.vectors:  # grows while new vectors turn up
            for symbol in range(SYMBOLS):
                costs = _with_inserts([min(cost + after[to] for _, cost, to in _choices(symbol, q)) for q in range(4)])
                low = min(costs)
                vector = tuple(c - low for c in costs)
                if vector not in number:
                    number[vector] = len(self.vectors)
                    self.vectors.append(vector)
                steps.append((number[vector], low))
        single = np.array(steps, np.int64).reshape(-1, SYMBOLS, 2)
        self.before, self.added = single[..., 0], single[..., 1]
        self.block_before, self.block_added = self.before, self.added
        for _ in range(BLOCK - 1):  # put one more turn in front of the blocks so far
            shape = (len(self.vectors), -1)
            self.block_added = (self.block_added[..., None] + self.added[self.block_before]).swapaxes(1, 2).reshape(shape)
            self.block_before = self.before[self.block_before].swapaxes(1, 2).reshape(shape)
        self.edits = {(v, s, q): self._edit(v, s, q) for v in range(len(self.vectors)) for s in range(SYMBOLS) for q in range(4)}

    def _edit(self, after: int, symbol: int, state: int) -> tuple[str, int]:
        """The first letters of the cheapest edits up to and including this turn, and the state after it."""
        now, later = self.vectors[self.before[after, symbol]], self.vectors[after]
        low, inserted = self.added[after, symbol], ""
        while True:
            found = [(edit, to) for edit, cost, to in _choices(symbol, state) if now[state] + low == cost + later[to]]
            if now[state] == INSERT + now[FOLLOWS[state]] and not (found and found[0][0] == "D"):
                inserted, state = inserted + "I", FOLLOWS[state]
            else:
                return inserted + found[0][0], found[0][1]

    def repair(self, symbols: bytes) -> tuple[int, str]:
        """(cost, letters) of the cheapest edits, the first in ASCII order among equally cheap ones."""
        head = len(symbols) % BLOCK
        blocks = np.frombuffer(symbols, np.uint8, offset=head).reshape(-1, BLOCK) @ SYMBOLS ** np.arange(BLOCK)[::-1]
        borders, cost = [0], 0
        for block in blocks[::-1].tolist():
            cost += int(self.block_added[borders[-1], block])
            borders.append(int(self.block_before[borders[-1], block]))
        first = borders[-1]
        for symbol in reversed(symbols[:head]):
            cost += int(self.added[first, symbol])
            first = int(self.before[first, symbol])
        cost += int(self.vectors[first][START])

        state, letters = START, []
        parts = [symbols[:head], *[symbols[at:at + BLOCK] for at in range(head, len(symbols), BLOCK)]]
        for turns, border in zip(parts, reversed(borders)):
            after = [border]  # cost vectors after the last, the second last, ... of these turns
            for symbol in turns[:0:-1]:
                after.append(int(self.before[after[-1], symbol]))
            for symbol, vector in zip(turns, reversed(after)):
                edit, state = self.edits[vector, symbol, state]
                letters.append(edit)
        return cost, "".join(letters) + {USER: "I", SYSTEM: "II"}.get(state, "")


@functools.lru_cache(1)
def tables() -> Tables:
    return Tables()


def in_order(chats: DataFrame) -> DataFrame:
    """The turns (conv_id, turn, role, text) with ``place``, which rises through every conversation.

    Turns are ordered by ``turn``, NULL first, then by role and text.  Ranges
    of the order are sorted apart, so a very long conversation takes many tasks."""
    order = ["conv_id", "turn", "role"]
    count = int(chats.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (chats.select(*order, "text").repartitionByRange(count, *order, F.left("text", F.lit(50)))
              .sortWithinPartitions(*order, "text"))
    return write_table(ranged.withColumn("place", F.monotonically_increasing_id()), work_path(chats.sparkSession, "turns"))


def faults(turns: DataFrame) -> DataFrame:
    """``turns`` without their texts, with ``fault``: blank, duplicate, truncated or NULL, the first that applies.

    A duplicate repeats role and text of an earlier turn of the conversation; a
    truncated turn does not end in a full stop, exclamation or question mark."""
    said = F.rtrim(F.coalesce("text", F.lit("")), F.lit(WHITESPACE))
    rows = turns.select(
        "conv_id", "turn", "place", F.coalesce("role", F.lit("")).alias("role"), F.md5("text").alias("digest"),
        F.when(said == "", "blank").when(~F.right(said, F.lit(1)).isin(".", "!", "?"), "truncated").alias("own"))
    first = (rows.groupBy(F.col("conv_id").alias("c"), F.col("role").alias("r"), F.col("digest").alias("d"))
             .agg(F.min("place").alias("first"), F.count("*").alias("times")).where("times > 1"))
    repeated = rows.join(first, F.expr("conv_id <=> c AND role = r AND digest = d AND place > first"), "left")
    return repeated.select("conv_id", "turn", "place", "role", F.when(
        (F.col("own") == "blank") | F.col("first").isNull(), F.col("own")).otherwise("duplicate").alias("fault"))


class _Conversation:
    """What is known of one conversation while its turns pass by: a byte per turn and a few counts."""

    def __init__(self, conv: int | None):
        self.conv, self.symbols, self.last, self.illegal = conv, bytearray(), None, 0
        self.turns, self.low, self.high = 0, None, None
        self.counts = {"blank": 0, "duplicate": 0, "truncated": 0}

    def add(self, turn: int | None, role: str, fault: str | None) -> None:
        initial = role[:1]
        self.illegal += self.last is not None and self.last + initial not in ("su", "ua", "au")
        self.last = initial
        if turn is not None and turn != self.high:
            self.turns, self.high = self.turns + 1, turn
            self.low = turn if self.low is None else self.low
        if fault:
            self.counts[fault] += 1
        at = "sua".find(initial) if initial else -1
        self.symbols.append(UNUSABLE if fault in ("blank", "duplicate")
                            else 1 + 2 * (at if at >= 0 else 3) + (fault == "truncated"))

    def row(self) -> dict:
        cost, audit = tables().repair(bytes(self.symbols))
        gaps = self.high - self.low + 1 - self.turns if self.turns else 0
        return {"conv_id": self.conv, "gaps": gaps, **self.counts, "illegal": self.illegal, "cost": cost, "audit": audit}


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Faults and the cheapest repair of each conversation of ``in_order``.

    Columns: conv_id; gaps (missing turn numbers); blank, duplicate, truncated
    (turns by their first fault); illegal (neighbouring turns whose roles can't
    follow each other); cost; audit, one letter for each edit in order: K keeps
    a turn, R gives it the role that is due, D deletes it and I inserts an empty
    one.  Blank and repeated turns have to be deleted.  Texts aren't read here;
    a task keeps one byte for each turn of the conversation in hand.
    """
    ship_package(turns.sparkSession)
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = pa.schema([("conv_id", pa.int64()), *[(n, pa.int64()) for n in numbers], ("audit", pa.string())])

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, done = None, []
        for batch in batches:
            for conv, turn, role, fault in columns(batch, "conv_id", "turn", "role", "fault"):
                if now is None or conv != now.conv:
                    if now:
                        done.append(now.row())
                    now = _Conversation(conv)
                now.add(turn, role, fault)
            yield pa.RecordBatch.from_pylist(done, schema)
            done = []
        if now:
            yield pa.RecordBatch.from_pylist([now.row()], schema)

    return (faults(turns).repartition("conv_id").sortWithinPartitions("conv_id", "place")
            .mapInArrow(step, "conv_id long, " + ", ".join(f"{n} long" for n in numbers) + ", audit string"))


def repaired(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns (conv_id, edit, role, text) that ``plans`` leaves or adds, each conversation's in order.

    Each plan travels ahead of its conversation, whose texts pass one by one.
    Conversations that lose all turns have no rows."""
    schema = pa.schema([("conv_id", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, audit, at, state = None, "", 0, START

        def inserted() -> Iterator[tuple]:
            nonlocal at, state
            while audit[at:at + 1] == "I":
                at, state = at + 1, FOLLOWS[state]
                yield conv, "I", ROLES[state], ""

        def edited(batch: pa.RecordBatch) -> Iterator[tuple]:
            nonlocal conv, audit, at, state
            for key, place, role, text in columns(batch, "conv_id", "place", "role", "text"):
                if place < 0:
                    yield from inserted()
                    conv, audit, at, state = key, text, 0, START
                    continue
                yield from inserted()
                edit, at = audit[at], at + 1
                if edit == "K":
                    state = KEPT[role[0], state]
                    yield conv, edit, role, text
                elif edit == "R":
                    state = FOLLOWS[state]
                    yield conv, edit, ROLES[state], text

        for batch in batches:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in edited(batch)], schema)
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in inserted()], schema)

    ahead = plans.select("conv_id", F.lit(-1).cast("long").alias("place"), F.lit("").alias("role"), F.col("audit").alias("text"))
    return (turns.select("conv_id", "place", "role", "text").union(ahead)
            .repartition("conv_id").sortWithinPartitions("conv_id", "place")
            .mapInArrow(step, "conv_id long, edit string, role string, text string"))


def digests(rows: DataFrame) -> DataFrame:
    """(conv_id, sha256) of the lines ``role:text`` of each conversation, straight from ``repaired``."""
    schema = pa.schema([("conv_id", pa.int64()), ("sha256", pa.string())])

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, line = None, None
        for batch in batches:
            done = []
            for conv, role, text in columns(batch, "conv_id", "role", "text"):
                if line is None or conv != now:
                    if line:
                        done.append({"conv_id": now, "sha256": line.hexdigest()})
                    now, line = conv, hashlib.sha256()
                else:
                    line.update(b"\n")
                line.update(f"{role}:{text}".encode())
            yield pa.RecordBatch.from_pylist(done, schema)
        if line:
            yield pa.RecordBatch.from_pylist([{"conv_id": now, "sha256": line.hexdigest()}], schema)

    return rows.mapInArrow(step, "conv_id long, sha256 string")
