"""Exact token counts of whole texts without encoding most of their words.

Byte-level BPE splits a text into pre-tokens and merges each by itself.  Which
vocabulary strings come out as one token when encoded alone is found once, before
any text is read; pre-tokens among them count as 1 and only the rest are merged.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import columns
from tessera.session import ship_package

TOKENIZER = "byte_bpe_50k.json"
# The split pattern of the byte-level BPE vocabulary.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Characters outside these long-settled blocks may be classed differently by
# another Unicode version, so texts that hold one are left to the tokenizer.
UNSETTLED = r"[^\u0000-\u001B -ԯ‐-‧、-〩ぁ-ゔァ-ヺ一-龥가-힣]"


@functools.lru_cache(1)
def _tokenizer(spec: str):
    from tokenizers import Tokenizer
    return Tokenizer.from_str(spec)


def whole_tokens(spec: str) -> frozenset[str]:
    """Vocabulary strings that encode alone as exactly one token, themselves."""
    tokenizer = _tokenizer(spec)
    ids = sorted(set(tokenizer.get_vocab(with_added_tokens=False).values()))
    texts = tokenizer.decode_batch([[i] for i in ids], skip_special_tokens=False)
    coded = tokenizer.encode_batch(texts, add_special_tokens=False)
    return frozenset(t for i, t, c in zip(ids, texts, coded) if c.ids == [i])


class _Counts(dict):
    """Token count of each distinct pre-token; starts again from the whole tokens when full."""

    def __init__(self, whole: frozenset[str], tokenizer, capacity: int = 700_000):
        super().__init__(dict.fromkeys(whole, 1))
        self.whole, self.tokenizer, self.capacity = whole, tokenizer, capacity

    def __missing__(self, piece: str) -> int:
        if len(self) >= self.capacity:
            self.clear()
            self.update(dict.fromkeys(self.whole, 1))
        self[piece] = n = len(self.tokenizer.encode(piece, add_special_tokens=False))
        return n


@functools.lru_cache(1)
def _counter(spec: str, whole: frozenset[str]):
    tokenizer, counts = _tokenizer(spec), _Counts(whole, _tokenizer(spec))
    pieces, unsettled = regex.compile(PRE_TOKENS), regex.compile(UNSETTLED)
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]

    def count(text: str | None) -> int:
        if not text:
            return 0
        if unsettled.search(text) or any(s in text for s in special):
            return len(tokenizer.encode(text, add_special_tokens=False))
        return sum(map(counts.__getitem__, pieces.findall(text)))

    return count


def token_counts(docs: DataFrame, tokenizer_dir: str | None = None, limit: int = 1024) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row of ``docs`` (doc_id, text).

    Counts equal those of the tokenizer over the whole text without added
    special tokens; NULL counts as empty.  ``tokenizer_dir`` defaults to the
    folder named by TOKENIZER_DIR.  Repeated rows are counted each.
    """
    ship_package(docs.sparkSession)
    spec = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER).read_text()
    whole = whole_tokens(spec)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(spec, whole)
        for batch in batches:
            n = pa.array([count(text) for (text,) in columns(batch, "text")], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), n], ["doc_id", "n_bytes", "n_tokens"])

    return (docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
            .mapInArrow(step, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
