"""Operators on documents, against brute force, the tokenizers themselves or held-out rows."""

from __future__ import annotations

import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import jaccard_join, jobs, language, licenses, mixing, packing, quality, token_counts

SCHEMA = "doc_id long, text string, lang string, source string, n_tokens long, size string"
BASE = [f"w{i}" for i in range(200)]
# Made up for these tests: copies, near copies, odd white space, control strings, NULLs and a repeated row.
ROWS = [
    (1, " ".join(BASE), "en", "a", 0, "x"),
    (2, " ".join(BASE).upper(), "en", "a", 0, "x"),
    (3, " ".join(BASE[:100] + ["new"] + BASE[100:]), "en", "b", 0, "x"),
    (4, " ".join(BASE[:150]), "en", None, 0, "x"),
    (5, None, None, None, None, None),
    (6, "", "en", "b", 0, "x"),
    (7, " \n\t ", None, "c", 0, "x"),
    (8, "three small words", "en", "c", 0, "x"),
    (9, "Three  small\nwords", "en", "c", 0, "x"),
    (10, "tab\tword\x1cx y <|endoftext|> <|startoftext|>don't É 数字 12\n\n  end ", "en", "c", 0, "x"),
    (11, "word " * 30_000, "en", "c", 0, "x"),
    (11, "word " * 30_000, "en", "c", 0, "x"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def corpus(spark, mid_dir):
    return spark.read.parquet(f"{mid_dir}/documents.parquet")


def _shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _components(sets, percent=80):
    root = {k: k for k in sets}
    holders = defaultdict(set)
    for k, s in sets.items():
        for g in s:
            holders[g].add(k)
    for k, s in sets.items():
        for other in set().union(*(holders[g] for g in s)) if s else ():
            if 100 * len(s & sets[other]) >= percent * len(s | sets[other]):
                low, high = sorted((root[k], root[other]))
                root = {x: low if r == high else r for x, r in root.items()}
    return root


@pytest.mark.parametrize("table", ["docs", "corpus"])
def test_similar_groups_match_brute_force(table, request):
    df = request.getfixturevalue(table)
    sets = {r.doc_id: _shingles(r.text) for r in df.collect()}
    root = _components(sets)
    got = jaccard_join.similar_groups(df).collect()
    assert len(got) == df.count()
    assert all((r.n_shingles, r.component_id) == (len(sets[r.doc_id]), root[r.doc_id]) for r in got)


def test_links_at_the_threshold(spark):
    # 9 words have 5 shingles; the first 8 have 4 of them: exactly 80 %.
    rows = [(1, " ".join(BASE[:9])), (2, " ".join(BASE[:8])), (3, " ".join(BASE[:7]))]
    got = {r.doc_id: r.component_id for r in
           jaccard_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: 1, 2: 1, 3: 3}


def test_similar_sets_share_a_part():
    random = np.random.default_rng(1)
    for n in [*range(1, 40), 100, 255, 256, 900]:
        a = np.unique(random.integers(0, 2 ** 63, n, np.uint64) * np.uint64(2))
        for lost in {0, n // 10, n // 9, n // 5}:
            b = np.unique(np.concatenate((a[lost:], random.integers(0, 2 ** 63, min(lost, n // 10), np.uint64))))
            if len(b) and jaccard_join.similar(a, b, 80):
                assert np.intersect1d(jaccard_join.part_keys(a, 80), jaccard_join.part_keys(b, 80)).size


@pytest.mark.parametrize("table", ["docs", "corpus"])
def test_token_counts_equal_the_tokenizer(table, request):
    df = request.getfixturevalue(table)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER))
    want = sorted((r.doc_id, len((r.text or "").encode()), len(tokenizer.encode(r.text or "").ids)) for r in df.collect())
    got = token_counts.token_counts(df).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_tokens) for r in got) == want
    assert all(r.over_limit == (r.n_tokens > 1024) for r in got)


@pytest.mark.parametrize("table", ["docs", "corpus"])
def test_packing_keeps_every_token(table, request):
    df = request.getfixturevalue(table).dropDuplicates(["doc_id"])
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))
    got = packing.pack(df, with_ids=True).collect()
    pieces, sequences = defaultdict(dict), defaultdict(list)
    for r in got:
        assert (r.length * 4, r.ids_crc32) == (len(r.ids), zlib.crc32(r.ids))
        pieces[r.doc_id][r.start] = bytes(r.ids)
        sequences[r.sequence_id].append((r.offset, r.length))
    for row in df.collect():
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids + [packing.END]
        assert b"".join(p for _, p in sorted(pieces[row.doc_id].items())) == np.array(ids, "<u4").tobytes()
    for held in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(held))])
        assert [o for o, _ in sorted(held)] == ends[:-1].tolist() and ends[-1] <= 4096
    assert len(sequences) <= 1.03 * -(-sum(r.length for r in got) // 4096) + 1


def test_pack_histogram_uses_every_length():
    lengths = {4096: 3, 4000: 5, 2048: 7, 1000: 40, 96: 2, 1: 30}
    used = defaultdict(int)
    for held, n in packing.pack_histogram(lengths, 4096):
        assert sum(held) <= 4096
        for length in held:
            used[length] += n
    assert used == lengths and packing.pack_histogram({}, 4096) == []


def _targets(sizes, weights=(3, 1, 2)):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    total, target, free = 1.5 * sum(sizes.values()), {}, set(sizes)
    while free:
        level = (total - sum(target.values())) / sum(weight[s] for s in free)
        over = {s for s in free if level * weight[s] > 2 * sizes[s]}
        target |= {s: 2 * sizes[s] for s in over} if over else {s: level * weight[s] for s in free}
        free = free - over if over else set()
    return target


@pytest.mark.parametrize("table", ["docs", "corpus"])
def test_mix_meets_its_targets(table, request):
    df = request.getfixturevalue(table)
    size = {r.doc_id: len(re.findall(mixing.WORD, r.text or "")) for r in df.collect()}
    sizes, taken, longest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in df.collect():
        sizes[r.source] += size[r.doc_id]
    want, got = _targets(sizes), mixing.mix(df).collect()
    for r in got:
        assert r.size == size[r.doc_id] and r.taken <= 2 * r.size and r.source_size == sizes[r.source]
        assert r.target == pytest.approx(want[r.source])
        assert all(0 <= p.moment <= 1 and p.words == r.size for p in r.passes)
        longest[r.source] = max(longest[r.source], r.size)
        taken[r.source] += r.taken
    assert all(abs(taken[s] - want[s]) <= longest[s] / 2 + 1e-6 for s in want)
    key = lambda r: (r.doc_id, r.taken, str(r.position))
    assert sorted(map(key, got)) == sorted(map(key, mixing.mix(df).collect()))


def test_training_order_repeats_texts(corpus):
    plan = mixing.mix(corpus)
    texts, got = {r.doc_id: r.text for r in corpus.collect()}, mixing.training_order(corpus, plan).collect()
    assert all(r.text == texts[r.doc_id] for r in got)
    assert sum(len(re.findall(mixing.WORD, r.text)) for r in got) == plan.agg(F.sum("taken")).first()[0]


def test_languages_of_held_out_rows(spark, mid_dir, corpus):
    got = jobs.document_languages(spark, mid_dir).join(corpus.where("lang IS NOT NULL"), "doc_id").where("held_out")
    assert got.where("lang = lang_pred").count() >= 0.98 * got.count() > 100


def test_language_of_odd_texts(docs, spark):
    got = {r.doc_id: r for r in language.identify(docs, language.train(docs)).collect()}
    assert {k for k, r in got.items() if r.lang_pred == "und"} == {5, 6, 7} and got[8].lang_pred == "en"
    nothing = language.identify(docs, language.train(docs.limit(0))).collect()
    assert {(r.lang_pred, r.score) for r in nothing} == {("und", 0.0)}


def test_quality_of_held_out_rows(spark, mid_dir):
    labels = spark.read.parquet(f"{mid_dir}/labels.parquet")
    got = jobs.document_quality(spark, mid_dir).where("held_out").join(labels, "doc_id")
    assert got.where("predicted = quality").count() >= 0.95 * got.count() > 50


def test_quality_of_odd_texts(docs):
    measured = quality.document_statistics(docs)
    for labelled in (measured.withColumn("label", F.lit(1)), measured.limit(0).withColumn("label", F.lit(1))):
        scores = [r.score for r in quality.score(measured, quality.fit(labelled)).collect()]
        assert len(scores) == len(ROWS) and all(0 <= s <= 1 for s in scores)


def test_license_notices(spark, corpus):
    # Made up for this test.
    more = [(-1, "Some words.\nReleased under the MIT License.\nMore words."), (-2, "MIT is a university. See the license."),
            (-3, None), (-4, ""), (-5, "Licensed under CC BY-NC 4.0.")]
    df = corpus.select("doc_id", "text").union(spark.createDataFrame(more, "doc_id long, text string"))
    got = {(r.doc_id, r.line): r.family for r in licenses.license_notices(df, licenses.train(df)).collect()}
    want = {(r.doc_id, i) for r in df.collect() for i, line in enumerate((r.text or "").split("\n"))
            if re.search("licensed under|under the MIT License", line)  or line.startswith("Licensed under")}
    assert set(got) == want and got[-1, 1] == "MIT" and got[-5, 0] == "CC-BY-NC"


def test_wrapped_license_notices(spark, corpus):
    # Usual notices wrapped at 80 characters, in documents made up for this test.
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:"""
    bsd = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:"""
    gpl = """ * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version."""
    plain = "The river rises in the hills\nand flows under the old bridge of the town."
    rows = [(1, f"Title\n\n{mit}\n\nMore."), (2, f"{plain}\n{bsd}\n{plain}"),
            (3, f"/*\n * A tool.\n *\n{gpl}\n */\n{plain}"), (4, f"{mit}\n\n{bsd}\n{gpl}"), (5, "\n".join([plain] * 50))]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = licenses.license_notices(df, licenses.train(corpus.select("doc_id", "text"))).collect()
    assert sorted((r.doc_id, r.line, r.family) for r in got) == [
        (1, 2, "MIT"), (2, 2, "BSD"), (3, 3, "GPL"), (4, 0, "MIT"), (4, 7, "BSD"), (4, 9, "GPL")]


def test_every_license_notice_of_a_line(spark, corpus):
    # Made up for this test.
    isc = ("Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is "
           "hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies.")
    apache = ("Licensed under the Apache License, Version 2.0 (the \"License\");\nyou may not use this file except in "
              "compliance with the License.")
    texts = {
        "The code is old. Licensed under the MIT License. The texts differ. Licensed under CC BY 4.0.": ["MIT", "CC-BY"],
        "Licensed under the Apache License, Version 2.0. Released under the GPL version 2 or later.": ["Apache-2.0", "GPL"],
        "Licensed under the MIT License. Licensed under CC BY-SA 4.0.": ["MIT", "CC-BY-SA"],
        "Licensed under the MIT License. " * 40: ["MIT"] * 40,
        f"{isc}\n\n{apache}": ["ISC", "Apache-2.0"],
        "// SPDX-License-Identifier: MIT\nint x;": ["MIT"],
        "# SPDX-License-Identifier: GPL-3.0-or-later\n# SPDX-License-Identifier: BSD-3-Clause": ["GPL", "BSD"],
        "SPDX-License-Identifier: Proprietary": [],
        "This course is not licensed under the MIT License.": [],
        "It was not released under the BSD License, and permission to copy it was not given.": [],
    }
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = licenses.license_notices(df, licenses.train(corpus.select("doc_id", "text"))).collect()
    got = {i: [] for i in range(len(texts))}
    for r in sorted(found):
        got[r.doc_id].append(r.family)
    assert got == dict(enumerate(texts.values()))


def test_empty_tables(docs):
    none = docs.limit(0)
    for result in (jaccard_join.similar_groups(none), token_counts.token_counts(none), packing.pack(none),
                   mixing.mix(none), quality.document_statistics(none),
                   licenses.license_notices(none, licenses.train(none))):
        assert result.count() == 0
