"""Find licence notices in documents, paragraph by paragraph.

A logistic regression over word pairs and triples names the licence family of a
passage or calls it unknown.  It is trained here, on altered copies of known
notices against the documents' own passages about licences that hold none.  A
notice counts as found only if the passage also holds most of one that is usual
for the family.  Notices may be wrapped over several lines, follow each other in
one line and stand inside longer paragraphs.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import columns
from tessera.session import ship_package

# Usual notices of each licence family.
NOTICES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License.",
        "This project is available under the Apache 2.0 license.",
    ),
    "BSD": (
        "Released under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met.",
        "Licensed under the 3-Clause BSD License.",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "GPL": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation.",
        "Released under the GPL version 2 or later.",
    ),
    "ISC": (
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction.",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
    ),
}
# Identifiers of the families' licences in SPDX tags.
SPDX = {
    "Apache-2.0": ("Apache-2.0",),
    "BSD": ("BSD-2-Clause", "BSD-3-Clause"),
    "CC-BY": ("CC-BY-4.0",),
    "CC-BY-NC": ("CC-BY-NC-4.0",),
    "CC-BY-SA": ("CC-BY-SA-4.0",),
    "GPL": ("GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-only", "GPL-3.0-or-later"),
    "ISC": ("ISC",),
    "MIT": ("MIT",),
    "MPL-2.0": ("MPL-2.0",),
}
# Sentences about licences that name none.
NAMELESS = (
    "See the license file for the terms of use.",
    "This work is licensed under terms that its author chose.",
    "Released under the terms below.",
    "All rights reserved. No license is granted.",
    "A license may be needed to use this software.",
    "SPDX-License-Identifier: Proprietary",
    "SPDX-License-Identifier: LicenseRef-Terms",
)
DENIED = ("Licensed", "Released")  # a notice that begins so says the opposite after "not"
GAP = 8  # words without a word pair of any notice that end a passage
_BLANKS = bytes(32 if i < 128 and not chr(i).isalnum() and i not in b"\n." else i for i in range(256))


def _words(line: bytes) -> list[bytes]:
    return [w for w in (w.strip(b".") for w in line.lower().split()) if w]


def _grams(words: list[bytes]) -> set[tuple[bytes, ...]]:
    return {*zip(words, words[1:]), *zip(words, words[1:], words[2:])}


def _prepared(text: str | bytes) -> bytes:
    return (text.encode() if isinstance(text, str) else text).translate(_BLANKS)


@dataclass
class Classifier:
    """Weights of word pairs and triples for 'unknown' and each family."""

    families: list[str]
    grams: dict[tuple[bytes, ...], int]
    weights: np.ndarray  # one row per gram, the last for the constant
    notices: list[tuple[str, frozenset]]
    heat: float = 1.0

    def __post_init__(self) -> None:
        self.holds = np.zeros((len(self.grams), len(self.notices)), np.int32)
        for i, (_, held) in enumerate(self.notices):
            self.holds[[self.grams[g] for g in held], i] = 1
        self.sizes = self.holds.sum(0)
        self.family = np.array([self.families.index(f) + 1 for f, _ in self.notices])

    def find(self, text: bytes, likely: float, share: float) -> Iterator[tuple[int, int, str, float, float]]:
        """Line, word in it, family, probability and notice share of every notice in a prepared text."""
        words, starts = [], []
        for line in text.split(b"\n"):
            starts.append(len(words))
            words += _words(line) or ([b""] * GAP if words and words[-1] else [])  # a blank line ends a passage
        marks = [i for i, pair in enumerate(zip(words, words[1:])) if pair in self.grams]
        fewest, first = share * self.sizes.min(), 0
        for last in range(1, len(marks) + 1):
            if last < len(marks) and marks[last] - marks[last - 1] <= GAP:
                continue
            passage = [(i, [g for n in (2, 3) if (g := self.grams.get(tuple(words[i:i + n]))) is not None])
                       for i in marks[first:last]]
            first = last
            if len({g for _, found in passage for g in found}) < fewest:
                continue
            for at, *hit in self._notices(passage, likely, share):
                line = bisect.bisect_right(starts, at) - 1
                yield line, at - starts[line], *hit

    def _notices(self, passage: list[tuple[int, list[int]]], likely: float,
                 share: float) -> Iterator[tuple[int, str, float, float]]:
        """The notices in a passage, given as (position, known grams that start there).

        From each start the passage grows word by word.  The classifier names the
        family, and the family's closest notice says where the notice begins and
        ends.  What the classifier rejects although it looks like a notice is left out whole.
        """
        most, start = 4 * len(max((g for _, g in self.notices), key=len)) // 5, 0
        while start < len(passage):
            seen, z, count = set(), self.weights[-1].copy(), np.zeros(len(self.notices), np.int32)
            best, rejected, begin = None, None, passage[start][0]
            for end in range(start, len(passage)):
                at = passage[end][0]
                if at - begin > most or best and at - passage[best[1]][0] > GAP:
                    break
                new = [g for g in passage[end][1] if g not in seen]
                if not new:
                    continue
                seen.update(new)
                z += self.weights[new].sum(0)
                count += self.holds[new].sum(0)
                alike = count >= share * self.sizes
                if not alike.any():
                    continue
                p = np.exp((z - z.max()) / self.heat)
                family = int(p.argmax())
                p = float(p[family] / p.sum())
                own = np.where(alike & (self.family == family), count, 0)
                closest = int(own.argmax())
                if family == 0 or p < likely or not own[closest]:
                    rejected = end
                    continue
                if best and own[closest] <= best[2]:
                    continue
                left, from_ = {g for g in seen if self.holds[g, closest]}, end + 1
                while left:
                    from_ -= 1
                    left.difference_update(passage[from_][1])
                if best and from_ > best[1]:
                    break  # the next notice
                best = from_, end, own[closest], family, p, own[closest] / self.sizes[closest]
                begin = passage[from_][0]
            if best:
                yield passage[best[0]][0], self.families[best[3] - 1], best[4], float(best[5])
                start = best[1] + 1
            else:
                start = (start if rejected is None else rejected) + 1


def train(docs: DataFrame, negatives: int = 2000, copies: int = 60, steps: int = 300) -> Classifier:
    """Fit on ``copies`` altered copies of each notice and about ``negatives`` passages about licences that hold none.

    The passages are drawn by a hash from all places in the texts that speak of
    licences, copyright or permission.  Probabilities are calibrated by one
    temperature on copies that the fit didn't see.
    """
    random = np.random.default_rng(0)
    families = sorted(NOTICES)
    texts = [(f, t) for f in families for t in (*NOTICES[f], *(f"SPDX-License-Identifier: {i}" for i in SPDX[f]))]
    notices = [(f, _words(_prepared(t))) for f, t in texts]
    denied = [[b"not", *_words(_prepared(t))] for _, t in texts if t.startswith(DENIED)]
    grams = set().union(*(_grams(w) for _, w in notices), *(_grams(w[:3]) for w in denied))
    grams = {g: i for i, g in enumerate(sorted(grams))}
    about = F.expr(r"regexp_extract_all(text, '(?i)(?:released|licen[cs]|copyright|permi(?:t|ssion))[^\\n]{0,150}', 0)")
    hard = docs.select("doc_id", F.posexplode(about).alias("place", "passage"))
    draw = F.pmod(F.xxhash64("doc_id", "place"), F.lit(1_000_000)) * max(1, hard.count())
    plain = [_words(_prepared(r[0])) for r in hard.where(draw < negatives * 1_000_000).select("passage").collect()]
    known = [_grams(n) for _, n in notices]
    plain = [w for w in plain if all(len(held & n) < 0.4 * len(n) for held in [_grams(w)] for n in known)]
    plain = plain or [[b"text"]]

    def altered(words: list[bytes]) -> list[bytes]:
        kept = [w for w in words if random.random() > 0.08]
        around = plain[random.integers(len(plain))][:random.integers(12)]
        return kept + around if random.random() < 0.5 else around + kept

    rows = [(families.index(f) + 1, altered(w) if i else w) for f, w in notices for i in range(copies)]
    rows += [(0, altered(_words(_prepared(t)))) for t in NAMELESS for _ in range(copies)] + [(0, w) for w in plain]
    rows += [(0, w[:2] + altered(w[2:]) if i else w) for w in denied for i in range(copies)]
    x = np.zeros((len(rows), len(grams) + 1), np.float32)
    x[:, -1] = 1
    for i, (_, words) in enumerate(rows):
        x[i, [grams[g] for g in _grams(words) & grams.keys()]] = 1
    y = np.eye(len(families) + 1, dtype=np.float32)[[label for label, _ in rows]]
    seen = random.random(len(rows)) < 0.8

    def softmax(z: np.ndarray) -> np.ndarray:
        e = np.exp(z - z.max(1, keepdims=True))
        return e / e.sum(1, keepdims=True)

    weights, speed = np.zeros((x.shape[1], y.shape[1]), np.float32), 0
    for _ in range(steps):
        slope = x[seen].T @ (softmax(x[seen] @ weights) - y[seen]) / seen.sum() + 1e-4 * weights
        speed = 0.9 * speed - slope
        weights = weights + speed
    heats = np.geomspace(0.25, 4, 17)
    loss = [-np.log((softmax(x[~seen] @ weights / h) * y[~seen]).sum(1) + 1e-12).mean() for h in heats]
    return Classifier(families, grams, weights, [(f, frozenset(_grams(w))) for f, w in notices],
                      float(heats[int(np.argmin(loss))]))


def license_notices(docs: DataFrame, model: Classifier, likely: float = 0.5, share: float = 0.6) -> DataFrame:
    """(doc_id, line, word, family, probability, notice_share) of every licence notice in ``docs`` (doc_id, text).

    ``line`` and ``word`` say where the notice begins, counted from 0.  Passages
    without a blank line in them are reported if their family is at least
    ``likely`` and they hold ``share`` of the word pairs and triples of one of the
    family's notices.  Notices may follow each other in one line.
    NULL, empty and notice-free texts give no row.
    """
    ship_package(docs.sparkSession)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc_id, text in columns(batch, "doc_id", "text"):
                found += [(doc_id, *hit) for hit in model.find(_prepared(text), likely, share)]
            kinds = [pa.int64(), pa.int32(), pa.int32(), pa.string(), pa.float64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in found], k) for i, k in enumerate(kinds)],
                                             ["doc_id", "line", "word", "family", "probability", "notice_share"])

    return (docs.where("text IS NOT NULL").select("doc_id", F.col("text").cast("binary").alias("text"))
            .mapInArrow(step, "doc_id long, line int, word int, family string, probability double, "
                               "notice_share double"))
