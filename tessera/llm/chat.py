"""Format conversations for training and mark the tokens that count for the loss.

A conversation is rendered as one text in which control strings mark every turn,
its role and its end.  Control strings inside roles and texts are escaped, which
can be undone exactly.  The rendered text is encoded once, with character offsets,
and the tokens of the assistant's turns are found by binary search of their spans.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import columns
from tessera.session import ship_package

TOKENIZER = "byte_bpe_50k.json"
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
LEARNED = "assistant"
PIECE = 1_000_000  # characters that the tokenizer gets at a time in very long conversations
_OPEN, _ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")
_RENDERED = re.compile(re.escape(TURN) + "(.*?)" + re.escape(TEXT) + "(.*?)" + re.escape(END), re.DOTALL)


def escape(text: str) -> str:
    """Put one more backslash into every ``<|``, so no control string is left."""
    return _OPEN.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


@functools.lru_cache(1)
def encoder(spec: str):
    """The tokenizer with the control strings as tokens of their own."""
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(spec)
    tokenizer.add_special_tokens([TURN, TEXT, END])
    return tokenizer


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The text of (role, text) turns and the sorted character spans that count for the loss."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = TURN + escape(role) + TEXT, escape(text)
        if role == LEARNED and body:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += head, body, END
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def loss_mask(offsets: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Which tokens, given by sorted (start, end) offsets, lie in one of the sorted spans."""
    change = np.zeros(len(offsets) + 1, np.int64)
    if spans and len(offsets):
        edges = np.searchsorted(offsets[:, 0], np.array(spans))
        np.add.at(change, edges[:, 0], 1)
        np.add.at(change, edges[:, 1], -1)
    return np.cumsum(change[:-1]) > 0


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, bool, list[tuple[str, str]]]]:
    """(conv_id, whether it ends here, turns) from sorted rows, at most about ``PIECE`` characters at a time."""
    now, turns, size = None, [], 0
    for batch in batches:
        for conv, role, text in columns(batch, "conv_id", "role", "text"):
            if turns and (conv != now or size >= PIECE):
                yield now, conv != now, turns
                turns, size = [], 0
            now = conv
            turns.append((role or "", text or ""))
            size += len(text or "")
    if turns:
        yield now, True, turns


def format_conversations(chats: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Training rows (conv_id, text, input_ids, loss_mask) from rows of (conv_id, turn, role, text).

    Every conversation is one row.  Turns are taken in the order of ``turn``, NULL
    first, equal ones by role and text; NULL roles and texts are empty, and rows
    without a conv_id form one conversation.  Only text of the role 'assistant'
    counts for the loss.  Very long conversations reach the tokenizer in pieces
    cut before a control string, where no token can cross, so the ids are those
    of the whole text.
    """
    ship_package(chats.sparkSession)
    spec = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER).read_text()

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, texts, ids, masks = encoder(spec), [], [], []
        for conv, ends, turns in _pieces(batches):
            text, spans = render(turns)
            coded = tokenizer.encode(text, add_special_tokens=False)
            texts.append(text)
            ids.append(np.array(coded.ids, np.int32))
            masks.append(loss_mask(np.array(coded.offsets, np.int64).reshape(-1, 2), spans))
            if ends:
                size = np.array([0, sum(map(len, ids))], np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([conv], pa.int64()), pa.array(["".join(texts)]),
                     *(pa.ListArray.from_arrays(size, np.concatenate(x)) for x in (ids, masks))],
                    ["conv_id", "text", "input_ids", "loss_mask"])
                texts, ids, masks = [], [], []

    return (chats.select("conv_id", "turn", "role", "text").repartition("conv_id")
            .sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(step, "conv_id long, text string, input_ids array<int>, loss_mask array<boolean>"))


def read_back(formatted: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """What each training row says: its turns, its loss text and their digests.

    Turns are parsed from the text; the loss text is decoded from the tokens
    under the mask.
    """
    spec = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER).read_text()

    def digests(conv: int | None, text: str, ids: np.ndarray, mask: np.ndarray) -> tuple:
        n, chars, turns, loss = 0, 0, hashlib.sha256(), hashlib.sha256()
        for turn in _RENDERED.finditer(text):
            n += 1
            turns.update(f"{unescape(turn[1])}\n{unescape(turn[2])}\n".encode())
        edges = np.flatnonzero(np.diff(np.concatenate(([0], mask.astype(np.int8), [0]))))
        for start, end in edges.reshape(-1, 2):
            said = unescape(encoder(spec).decode(ids[start:end].tolist(), skip_special_tokens=False))
            chars += len(said)
            loss.update(said.encode())
        return conv, n, turns.hexdigest(), chars, loss.hexdigest(), len(text)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                            ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
        for batch in batches:
            conv, text, ids, mask = (batch.column(batch.schema.get_field_index(c))
                                     for c in ("conv_id", "text", "input_ids", "loss_mask"))
            found = [digests(conv[i].as_py(), text[i].as_py(), ids[i].values.to_numpy(),
                             mask[i].values.to_numpy(zero_copy_only=False)) for i in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in found], f.type) for i, f in enumerate(schema)],
                                             schema=schema)

    return formatted.mapInArrow(step, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                      "loss_sha256 string, formatted_chars long")


def conversation_digests(chats: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """One row of ``read_back`` for each formatted conversation."""
    return read_back(format_conversations(chats, tokenizer_dir), tokenizer_dir)
