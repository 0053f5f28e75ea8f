"""Document operators against plain Python versions, on small tables that hold odd rows."""

from __future__ import annotations

import collections
import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from meterwise.llm import decontamination, languages, licences, lines, near_duplicates, packing, personal_data, quality

SCHEMA = "doc_id long, text string, lang string, score string, n_words string, row string"
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def invented(seed: int, words: int, letters: str = "abcde") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(words))


def odd_texts() -> list[str | None]:
    """Made-up texts: null, empty, white space, copies, near copies, shared lines and one very long text."""
    base = invented(1, 120).split()
    near = [" ".join(base[:k] + ["changed"] + base[k + 1 :]) for k in range(0, 40, 3)]
    shared = [f"{invented(100 + k, 12)}\n  A Shared LINE \n{invented(200 + k, 5)}\n" for k in range(12)]
    return [None, "", " \n\t ", "one", "One two", "Ünï cödé\n\nx", *["copy of a text " * 5] * 6, " ".join(base), *near, *shared,
            invented(7, 30_000), invented(8, 120), "it's 10  +  20 = 30?!  \n <|endoftext|>", "123 456", "one <|endoftext|> two<|endoftext|>three <|endoftext|"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "aa" if i % 2 else "bb", "x", "y", "z") for i, t in enumerate(odd_texts())]
    rows += [rows[8], (None, "no id here", None, None, None, None), (3, "a second text of one id", "aa", None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text: str | None, n: int) -> frozenset:
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER)) if w]
    return frozenset(tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))) if words else frozenset()


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80), (1, 50)])
def test_near_duplicate_groups_equal_brute_force(spark, words, percent):
    rows = list(enumerate(odd_texts()))
    sets = {i: shingles(t, words) for i, t in rows}
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(frame, words, percent).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in sets}


def test_one_of_each_group_stays(docs, nothing):
    kept = near_duplicates.keep_one_of_each_group(docs).collect()
    texts = collections.Counter(r.text for r in kept)
    assert texts["copy of a text " * 5] == 1 and texts[None] == 1 and texts["no id here"] == 1
    assert near_duplicates.keep_one_of_each_group(nothing).columns == nothing.columns
    assert near_duplicates.keep_one_of_each_group(nothing).count() == 0


def test_deleted_ranges_find_sets_that_differ_in_one_element():
    rng = np.random.default_rng(3)
    space = near_duplicates.Space(1, 1, 100, 0, 1, 1)
    full = np.unique(rng.integers(0, 1 << 63, 30, dtype=np.uint64))
    less = np.delete(full, 4)
    a, b = (set(near_duplicates.signatures(x, [space]).tolist()) for x in (full, less))
    assert a & b
    assert np.bitwise_count(near_duplicates.sketch(full) ^ near_duplicates.sketch(less)).sum() == 1


def test_only_shared_signatures_and_likely_links_go_on(spark):
    signed = np.random.default_rng(5).integers(0, 1 << 63, 20_000, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    shared = spark.createDataFrame([(int(s),) for s in signed[:1000].view(np.int64)], "signature long")
    passed = near_duplicates._passing(signed, near_duplicates._signature_filter(shared))
    assert set(signed[:1000].tolist()) <= set(passed.tolist()) and len(passed) < 4000
    # Nodes 1 and 2 nearly agree; 3 only shares their signature.
    sets = [np.arange(200, dtype=np.uint64), np.arange(201, dtype=np.uint64), np.arange(500, 700, dtype=np.uint64)]
    facts = spark.createDataFrame([(i, len(s), near_duplicates.sketch(s).view(np.int64).tolist()) for i, s in enumerate(sets, 1)],
                                  "node long, n long, sketch array<long>")
    now = spark.createDataFrame([(7, i, i) for i in (1, 2, 3)], "signature long, node long, root long")
    found = {tuple(sorted(r)) for every in (False, True) for r in near_duplicates._candidates(now, facts, 80, every, False).collect()}
    assert found == {(1, 2)}


@pytest.mark.parametrize("hot_lines", [1000, 1, 0])
def test_common_lines_equal_brute_force(docs, nothing, monkeypatch, hot_lines):
    monkeypatch.setattr(lines, "HOT_LINES", hot_lines)
    rows = docs.collect()
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(ASCII_LOWER)
    seen = collections.Counter(k for r in rows for k in {key(x) for x in (r.text or "").split("\n")} if k)
    want = collections.Counter()
    for r in rows:
        split = (r.text or "").split("\n")
        kept = [x for x in split if not key(x) or seen[key(x)] < 10]
        want[r.doc_id, "\n".join(kept), len(split), len(split) - len(kept), r.score] += 1
    got = collections.Counter((r.doc_id, r.text, r.n_lines, r.n_dropped, r.score) for r in lines.drop_common_lines(docs).collect())
    assert got == want and any(k[3] for k in want)
    assert lines.drop_common_lines(nothing).count() == 0


@pytest.mark.parametrize("automaton_words", [500_000, 60])
def test_passages_equal_brute_force(spark, nothing, automaton_words):
    item = invented(50, 20)
    texts = [None, "", "...", item, invented(51, 300) + " " + item.upper().replace(" ", ", ") + " end", item[:40], "short item", "a Short, item!",
             invented(52, 40) + " " + " ".join(item.split()[2:16])]
    items = [(1, item), (10, "short item"), (2, None), (3, "!"), (4, invented(53, 90))]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(ASCII_LOWER))
    windows = [(str(i), split(t)[k : k + 13]) for i, t in items for k in range(max(1, len(split(t)) - 12)) if split(t)]
    want = {}
    for i, t in enumerate(texts):
        words, hit, found = split(t), set(), set()
        for (name, w), at in itertools.product(windows, range(len(words))):
            if words[at : at + len(w)] == w:
                hit |= set(range(at, at + len(w)))
                found.add(name)
        want[i] = (len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words))
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in
           decontamination.find_passages(frame, bench, automaton_words=automaton_words).collect()}
    assert got == want
    assert decontamination.find_passages(nothing, bench.limit(0)).count() == 0


def test_packing_keeps_every_token_once(docs, nothing):
    folder = os.environ["TOKENIZER_DIR"]
    plain = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    pieces = packing.tokenize_pieces(docs, f"{folder}/byte_bpe_50k.tiktoken", with_ids=True)
    want = collections.Counter()
    for r in docs.collect():
        ids = plain.encode(r.text or "", add_special_tokens=False).ids + [0]
        head = len(ids) % 2048 or 2048
        for k, start in enumerate([0, *range(head, len(ids), 2048)]):
            part = ids[start : head if k == 0 else start + 2048]
            want[r.doc_id, k, start, len(part), zlib.crc32(np.array(part, dtype="<u4").tobytes()), tuple(part)] += 1
    got = packing.pack_best_fit(pieces, rank_group=3).collect()
    assert collections.Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32, tuple(r.ids)) for r in got) == want
    used = collections.defaultdict(list)
    for r in got:
        used[r.sequence_id].append((r.offset, r.length))
    for places in used.values():
        ends = list(itertools.accumulate(n for _, n in sorted(places)))
        assert [at for at, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 2048
    assert len(used) <= 1 + 11 * sum(r.length for r in got) / 2048 / 9
    assert packing.pack_best_fit(packing.tokenize_pieces(nothing, f"{folder}/byte_bpe_50k.tiktoken")).count() == 0


def test_languages_of_held_out_texts(spark, docs, nothing):
    rows = [(i, invented(i, 60, "abcdeo" if i % 2 else "stuvwo"), "one" if i % 2 else "two") for i in range(200)]
    rows += [(900, None, "one"), (901, "12 34!", "one"), (902, "", None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = languages.train_language_model(frame.where("doc_id < 150"))
    got = {r.doc_id: r for r in languages.identify_languages(frame, model).collect()}
    assert all(got[i].lang_pred == got[i].lang and 0 <= got[i].score <= 1 for i in range(150, 200))
    assert {got[i].lang_pred for i in (900, 901, 902)} == {"und"}
    assert languages.train_language_model(nothing) is None
    assert {r.lang_pred for r in languages.identify_languages(docs, None).collect()} == {"und"}


def test_more_languages_than_landmarks(spark, monkeypatch):
    monkeypatch.setattr(languages, "MAX_FIT_TEXTS", 2400)
    alphabets = ["".join(chr(0x4E00 + 6 * k + j) for j in range(6)) for k in range(600)]
    rows = [(10 * k + i, invented(10 * k + i, 30, alphabets[k]), f"l{k}") for k in range(600) for i in range(6)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(4)
    model = languages.train_language_model(frame.where("doc_id % 10 < 5"))
    assert len(model.languages) > 570 and len(model.weights) == 2
    assert languages.identify_languages(frame.where("doc_id % 10 = 5"), model).where("lang_pred is null or not score between 0 and 1").count() == 0


def test_identifiers_need_two_patterns_and_spread_until_nothing_is_new(spark):
    # Made-up values: one frequent pattern alone tells nothing. Along the chain, two patterns each tell a tenth as many new values.
    rows = [("often", f"v{k}", "email") for k in range(500)] + [("often", "single", None)]
    size = [20_000, 2000, 200, 20, 2]
    for step in range(4):
        for side in "ab":
            rows += [(f"{side}{step}", f"s{step}-{k}", None if step else "email") for k in range(size[step])]
            rows += [(f"{side}{step}", f"s{step + 1}-{k}", None) for k in range(size[step + 1])]
    found = personal_data.identifiers_by_context(spark.createDataFrame(rows, "context string, value string, kind string")).collect()
    assert {r.value for r in found} == {f"s{step}-{k}" for step in range(1, 5) for k in range(size[step])} and len(found) == 2222


def test_long_texts_of_many_identifiers_and_lines(spark):
    # Made-up addresses; work that grew with the square of the text would take many minutes here.
    words = [f"a{k}@b.org" if k % 50 == 0 else str(k) for k in range(60_000)]
    text = " ".join(words)
    found = personal_data.find_identifiers(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().base
    assert [text[s.start : s.end] for s in found if s.kind == "email"] == words[::50]
    common = "\n".join(f"line {k}" for k in range(60_000))
    rows = [(k, common + f"\nown {k}\n{common}") for k in range(10)]
    got = lines.drop_common_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.text, r.n_lines, r.n_dropped) for r in got) == [(k, f"own {k}", 120_001, 120_000) for k in range(10)]


def test_identifiers_with_fixed_formats_and_by_context(spark, nothing):
    # All identifiers are made up for the test.
    texts = [None, "", "a@b.co, x@y@z.org_q@w.de", "1.2.3.4.5 999.1.1.1 010.0.0.255", "card 4111 1111 1111 1111 or 4111 1111 1111 1112",
             "call +49 (30) 123-4567. or +1 2", "é a.b@c.d-e.f", "7" * 5000 + "@", "x" * 50_000]
    texts += [f"please write to user{k}@mail{k}.org today and {invented(k, 4)} mail me under name{k}@host{k}.net" for k in range(300)]
    texts += ["please write to someone@intranet today and again mail me under someone@intranet now", "we write someone@other today"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in personal_data.find_identifiers(frame).collect()}
    spans = lambda i, column="base": [(s.kind, texts[i][s.start : s.end]) for s in got[i][column]]
    assert got[0].base == [] and got[1].base == [] and got[8].base == [] and got[7].base == []
    assert spans(2) == [("email", "a@b.co"), ("email", "y@z.org"), ("email", "_q@w.de")]
    assert spans(3) == [("ip", "1.2.3.4"), ("ip", "010.0.0.255")]
    assert spans(4) == [("card", "4111 1111 1111 1111")]
    assert spans(5) == [("phone", "+49 (30) 123-4567")]
    assert spans(6) == [("email", "a.b@c.d-e.f")]
    assert spans(309) == [] and spans(309, "spans") == [("email", "someone@intranet")] * 2
    assert personal_data.find_identifiers(nothing).count() == 0


def test_licences(spark, docs):
    # Notices are quoted as licences print them.
    assert [x["licence"] for x in licences.find_licences("Text.\nLicensed under the Apache License, Version 2.0.\nMore")] == ["Apache-2.0"]
    assert [x["licence"] for x in licences.find_licences("no stop\nReleased under the MIT License.")] == ["MIT"]
    assert licences.find_licences("We talk about the MIT License here.") == [] == licences.find_licences(None)
    assert licences.scan_licences(docs).where(F.size("licences") > 0).count() == 0


NOTICES = {  # as the licences print them, with made-up holders
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
    **{f"{short}-{v}": f"""This program is free software: you can redistribute it and/or modify
it under the terms of the GNU {name} as published by
the Free Software Foundation, either version {v} of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY. See the GNU {name} for more details.""" for short, v, name in (
        ("GPL", "3", "General Public License"), ("LGPL", "2.1", "Lesser General Public License"), ("AGPL", "3", "Affero General Public License"))},
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.""",
    "BSD-2-Clause": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "CC0-1.0": "To the extent possible under law, Ann Other has waived all copyright and related or neighboring rights to this work.",
    **{f"CC-{short}-4.0": f"This work is licensed under a Creative Commons {name} 4.0 International License." for short, name in (
        ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))},
}
NOTICES["BSD-3-Clause"] = NOTICES["BSD-2-Clause"] + """

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""


@pytest.mark.parametrize("licence", NOTICES)
def test_verbatim_notices_plain_and_in_comments(licence):
    lines = NOTICES[licence].split("\n")
    for before, sign, after in (("", "", ""), ("x = 1\n", "# ", "\ny = 2"), ("/*\n", " * ", "\n */\nint x;"), ("", "// ", ""), ("", "dnl ", "\n")):
        text = before + "\n".join(sign + line for line in lines) + after
        found = licences.find_licences(text)
        assert [x["licence"] for x in found] == [licence], text
        assert text[found[0]["start"]:].startswith(lines[0].split()[0]) or licence == "CC0-1.0"


@pytest.mark.parametrize(("text", "want"), [
    ("This project is licensed under the MIT License.", ["MIT"]),
    ("This project is licensed under the MIT License - see the LICENSE file", ["MIT"]),
    ("Licensed under the MIT License\nmore text without a stop", ["MIT"]),
    ("Foo is released under the 3-clause BSD license", ["BSD-3-Clause"]),
    ("Distributed under the Simplified BSD License.", ["BSD-2-Clause"]),
    ("governed by a BSD-style license that can be found in the LICENSE file.", ["BSD"]),
    ("Released under the ISC license.", ["ISC"]), ("Released under the Unlicense.", ["Unlicense"]),
    ("Licensed under CC0 1.0 Universal.", ["CC0-1.0"]), ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
    ("Available under the terms of the GPLv3 or later.", ["GPL-3"]), ("Licensed under the GNU GPL, version 2.", ["GPL-2"]),
    ("Licensed under either of\n\n * Apache License, Version 2.0, (LICENSE-APACHE or a link)\n * MIT license (LICENSE-MIT)\n\nat your option.",
     ["Apache-2.0", "MIT"]),
    ("It is not licensed under the MIT License.", []), ("Many projects are released under the MIT License.", []),
])
def test_usual_wordings(text, want):
    assert [x["licence"] for x in licences.find_licences(text)] == want


def test_quality_tells_junk_from_text(spark, docs, nothing):
    good = [(i, "\n".join(invented(i * 10 + k, 12).capitalize() + "." for k in range(5))) for i in range(300)]
    junk = [(1000 + i, text) for i in range(20) for text in (
        "word " * 60, " ".join(w + "$$$" for w in invented(i, 50).split()), invented(i, 50).upper().replace(" ", "!! "))]
    frame = spark.createDataFrame(good + junk, "doc_id long, text string")
    rows = quality.score_quality(frame).collect()
    right = [r.keep == (r.doc_id < 1000) for r in rows]
    assert len(rows) == 360 and sum(right) >= 0.95 * len(right)
    odd = quality.score_quality(docs).collect()
    assert len(odd) == docs.count() and all(not r.keep for r in odd if not (r.text or "").strip())
    assert quality.score_quality(nothing).count() == 0


def test_quality_of_documents_without_ids(spark):
    good = ["\n".join(invented(i * 10 + k, 12).capitalize() + "." for k in range(5)) for i in range(200)]
    junk = [" ".join(w + "$$$" for w in invented(i, 50).split()) for i in range(60)]
    frame = spark.createDataFrame([(None, t) for t in good + junk], "doc_id long, text string")
    kept = {r.text for r in quality.score_quality(frame, train_texts=100).where("keep").collect()}
    assert len(kept & set(good)) >= 190 and len(kept & set(junk)) <= 3
    assert quality.score_quality(spark.createDataFrame([(None, "word " * 60)] * 50, frame.schema), train_texts=5).where("keep").count() == 0
