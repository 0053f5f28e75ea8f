"""Tokens, ranked search and conversation repair against plain Python versions, on small tables that hold odd rows."""

from __future__ import annotations

import base64
import itertools
import math
import random
from collections import Counter

import duckdb
import pytest
import regex
from pyspark.sql import functions as F

from meterwise.llm import conversations, ranked_search, tokens
from tests.llm.test_documents import invented, odd_texts

SCHEMA = "doc_id long, text string, ids string, decoded string, score string, n string, terms string, rank string"


def frame(spark, rows, partitions=3):
    return spark.createDataFrame([(i, t, *["x"] * 6) for i, t in rows], SCHEMA).repartition(partitions)


# --- tokens

@pytest.fixture(scope="module")
def ranks():
    with open(tokens.default_ranks(), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merged(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Byte-pair encoding as defined: join the neighbours of lowest rank until none can be joined."""
    parts = [bytes([b]) for b in piece]
    while True:
        pairs = [(ranks[a + b], k) for k, (a, b) in enumerate(itertools.pairwise(parts)) if a + b in ranks]
        if not pairs:
            return [ranks[p] for p in parts]
        _, k = min(pairs)
        parts[k : k + 2] = [parts[k] + parts[k + 1]]


def test_ids_equal_plain_encoding_and_decode_to_the_text(spark, ranks):
    texts = [*odd_texts(), "it's 10  +  20 = 30?!  \n\n <|endoftext|>\t x", "日本語、テキスト。 'sab 'll   x\x1c y", "🙂" * 9]
    got = {r.doc_id: r for r in tokens.decode_ids(tokens.encode_texts(frame(spark, enumerate(texts)))).collect()}
    assert len(got) == len(texts) and got[0].score == "x"
    for k, text in enumerate(texts):
        text = text or ""
        assert bytes(got[k].decoded) == text.encode()
        if len(text) < 20_000:
            assert got[k].ids == [i for piece in regex.findall(tokens.SPLIT_PATTERN, text) for i in merged(piece.encode(), ranks)]


def test_parts_of_long_texts_join_to_the_same_ids(monkeypatch):
    codec = tokens.Codec(tokens.default_ranks())
    rng = random.Random(5)
    pieces = ["word", "It's", " ", "  ", "\n", "\n \n", "12", ".", "、", "é", "...", "'", "'s", "_", "語", "\t", " ", " " * 30, "\n" * 25]
    texts = ["".join(rng.choices(pieces, k=400)) for _ in range(60)]
    whole = [codec.encode(t).tolist() for t in texts]
    monkeypatch.setattr(tokens, "PART_CHARS", 7)
    monkeypatch.setattr(tokens, "LONG_SPACE", 20)
    monkeypatch.setattr(tokens, "_SPACE", regex.compile(tokens._SPACE.pattern.replace("10000", "20")))
    assert max(len(list(tokens.split_parts(t))) for t in texts) > 50
    assert [codec.encode(t).tolist() for t in texts] == whole


def test_very_long_white_space(spark):
    text = "a" + " " * 2_000_000 + "b" + "\n" * 1_500_000
    row = tokens.decode_ids(tokens.encode_texts(frame(spark, [(1, text)]))).select(F.md5("decoded") == F.md5("text"), F.size("ids")).first()
    assert row[0] and row[1] > 2


def test_ids_outside_the_vocabulary_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, None), (2, []), (3, [10**9]), (4, [-1])], "k int, ids array<int>")
    assert {r.k: r.decoded for r in tokens.decode_ids(rows).collect()} == {1: b"", 2: b"", 3: None, 4: None}
    assert tokens.decode_ids(tokens.encode_texts(frame(spark, []))).count() == 0


# --- ranked search

def ranked(docs, items, top):
    split = lambda t: regex.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if c < "\x80" else c for c in t or ""))
    counts = [(i, Counter(split(t))) for i, t in docs if split(t)]
    total = sum(c.total() for _, c in counts)
    out = set()
    bags = {}
    for item, text in dict.fromkeys(items):
        bags.setdefault(item, Counter()).update(split(text))
    for item, bag in bags.items():
        weights = {w: math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * sum(w in c for _, c in counts) + 1))) for w in bag}
        scores = []
        for place, (i, c) in enumerate(counts):
            m = 75 + 25 * c.total() * len(counts) // total
            scores.append((-sum(k * weights[w] * (10**9 * c[w] // (1000 * c[w] + 12 * m)) for w, k in bag.items() if w in c), i is None, i or 0, place))
        best = sorted(s for s in scores if s[0] < 0)[:top]
        out |= {(item, rank, None if none else i, -s) for rank, (s, none, i, _) in enumerate(best, 1)}
    return out


@pytest.mark.parametrize(("top", "block_chars", "cells"), [(20, 2_000_000, 2_000_000), (3, 300, 40)])
def test_search_equals_brute_force(spark, monkeypatch, top, block_chars, cells):
    monkeypatch.setattr(ranked_search, "CELLS", cells)
    docs = [*enumerate(odd_texts()), *[(100 + k, invented(k % 25, 30, "ab")) for k in range(60)], (None, invented(3, 20, "ab"))]
    docs += docs[-5:]
    items = [*[(k, invented(k, 12, "ab")) for k in range(12)], (1, invented(1, 12, "ab")), (2, "ba AB ab ab"), (50, None), (51, "?!"), (52, "notthere"),
             (None, "copy of"), (53, "Ünï cödé")]
    found = ranked_search.search_documents(frame(spark, docs), spark.createDataFrame(items, "item_id long, text string"), top, block_chars)
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == ranked(docs, items, top)


def test_search_of_empty_tables(spark):
    some, items = frame(spark, [(1, "a b")]), spark.createDataFrame([(1, "a")], "item_id int, text string")
    assert ranked_search.search_documents(some.limit(0), items).count() == 0
    assert ranked_search.search_documents(some, items.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]


def test_shared_terms_are_summed_once():
    bags = [dict.fromkeys([*range(10), 100 + k], 1) for k in range(8)] + [{0: 2, 1: 1}, {}]
    sharing = ranked_search.share_terms(bags)
    sums = [{leaf: 1} for leaf in sharing.leaves]
    for pairs in sharing.sums:
        sums += [Counter(sums[a]) + Counter(sums[b]) for a, b in pairs]
    assert [sum((Counter(sums[n]) for n in nodes), Counter()) for nodes in sharing.queries] == [Counter(b.items()) for b in bags]
    assert sum(map(len, sharing.queries)) < 25 < sum(map(len, bags))


def test_ranking_equals_sql(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        con = duckdb.connect()
        for name in ("documents", "benchmark"):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
        assert {tuple(r) for r in ranked_search.benchmark_ranking(spark, folder).collect()} == set(con.execute(ranked_search.RANKING_SQL).fetchall())


# --- conversations

def cheapest(turns):
    """All edits of a short conversation tried one by one: least cost, first audit, repaired turns."""
    best = None
    stack = [(0, "", (), 0)]
    while stack:
        cost, audit, out, at = stack.pop()
        if best and cost > best[0]:
            continue
        roles = "".join(r[:1] for r, _ in out)
        if not regex.fullmatch(r"(s?(ua)*u?)?", roles):
            continue
        if at == len(turns) and regex.fullmatch(r"(s?(ua)+)?", roles):
            best = min(best or (cost, audit, out), (cost, audit, out))
        if at < len(turns):
            role, text, fault = turns[at]
            stack.append((cost + 4, audit + "D", out, at + 1))
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                stack.append((cost + more, audit + "K", (*out, (role, text)), at + 1))
                stack += [(cost + more + 3, audit + "R", (*out, (r, text)), at + 1) for r in ("user", "assistant")]
        if cost + 3 <= 4 * len(turns):
            stack += [(cost + 3, audit + "I", (*out, (r, "")), at) for r in ("user", "assistant")]
    return best


def test_repairs_are_the_cheapest_of_all(spark):
    rng = random.Random(11)
    rows, want = [], {}
    for conv in range(150):  # made-up turns, damaged on purpose
        turns = [(rng.choice(["user", "assistant", "user", "assistant", "system", "tool", " "]), rng.choice(["Yes.", "No?", "and then", " \n", f"text {k}."]))
                 for k in range(rng.randint(1, 5))]
        rows += [(conv, k, *t, "x") for k, t in enumerate(turns)]
        seen, judged = set(), []
        for role, text in turns:
            fault = "blank" if not text.strip() else "duplicate" if (role, text) in seen else None if text[-1] in ".?" else "truncated"
            seen.add((role, text))
            judged.append((role, text, fault))
        want[conv] = cheapest(judged)
    edits = conversations.repair_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, fault string"))
    got = {}
    for r in edits.collect():
        cost, audit, out = got.get(r.conv_id, (0, "", ()))
        got[r.conv_id] = (r.cost, audit, out) if r.edit is None else (0, audit + r.edit, (*out, (r.new_role, r.text)) if r.new_role is not None else out)
    assert got == want


def test_repair_keeps_no_more_turns_than_are_open():
    repair, widest = conversations.Repair(), 0
    for k in range(20_000):
        repair.add((["user", "assistant"][k % 2 if k % 7 else 0], None, k, "text."))
        step, length = repair._survivors[0][1], 0
        while step is not repair._root:
            step, length = step.before, length + 1
        widest = max(widest, length)
    assert widest < 100


def test_summary_of_odd_conversations(spark):
    rows = [(1, 3, "user", "Hi."), (1, 7, "assistant", "Hello!"), (1, None, None, None), (1, 7, "assistant", "Hello!"), (None, None, "user", "Who?"),
            ("2", 1, "system", "")]
    turns = spark.createDataFrame([(None if c is None else str(c), t, r, x) for c, t, r, x in rows], "conv_id string, turn long, role string, text string")
    got = {r.conv_id: tuple(r)[1:-1] for r in conversations.summarise_repairs(conversations.repair_conversations(turns)).collect()}
    assert got == {"1": (3, 1, 1, 0, 2, 8, "DKKD"), None: (0, 0, 0, 0, 0, 3, "KI"), "2": (0, 1, 0, 0, 0, 4, "D")}
    assert conversations.summarise_repairs(conversations.repair_conversations(turns.limit(0))).count() == 0
