"""Detection of documents that repeat passages of a benchmark.

Benchmark items become windows of consecutive words. One Aho-Corasick automaton holds all windows, with one
symbol for each word of the benchmark, so every text is scanned once and a match tells which words it covers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import repeat

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterwise.llm.shingles import frugal
from meterwise.llm.tables import read_corpus
from meterwise.sources.storage import materialize

WINDOW_WORDS = 13
#: A document is contaminated when at least one in so many of its words is hit.
HIT_SHARE = 20
#: Benchmark words in one automaton; larger benchmarks are scanned for in several passes.
AUTOMATON_WORDS = 500_000
FOUND = "struct<n_words:bigint,hits:array<struct<first:bigint,last:bigint>>,items:array<string>>"

# Words consist of a-z, digits and everything outside ASCII; A-Z count as a-z, other ASCII signs separate words.
_NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_NORMAL).split()


class Passages:
    """All windows of some items in one automaton over word symbols."""

    def __init__(self, items: Iterable[tuple[str, str]], window: int):
        self.symbols: dict[bytes, str] = {}
        self.automaton = ahocorasick.Automaton()
        owners: dict[str, set[str]] = {}
        for item_id, text in items:
            # Symbols start above the surrogates; chr(0) stands for any word that no item has.
            coded = "".join([self.symbols.setdefault(w, chr(0xE000 + len(self.symbols))) for w in words_of(text)])
            for at in range(max(1, len(coded) - window + 1) if coded else 0):
                owners.setdefault(coded[at : at + window], set()).add(item_id)
        for passage, ids in owners.items():
            self.automaton.add_word(passage, (len(passage), sorted(ids)))
        self.empty = not owners
        if not self.empty:
            self.automaton.make_automaton()

    def find(self, text: str | None) -> tuple[int, list[tuple[int, int]], list[str]]:
        """Number of words, the runs of words inside passages (ends exclusive), and the items found."""
        words = words_of(text)
        runs: list[list[int]] = []
        items: set[str] = set()
        if words and not self.empty:
            coded = "".join(map(self.symbols.get, words, repeat("\0")))
            for last, (length, ids) in self.automaton.iter(coded):
                items.update(ids)
                first = last + 1 - length
                while runs and first <= runs[-1][1]:
                    first = min(first, runs.pop()[0])
                runs.append([first, last + 1])
        return len(words), [tuple(r) for r in runs], sorted(items)


def _scanner(items: list[tuple[str, str]], window: int) -> Callable[[Column], Column]:
    kept: list[Passages] = []

    @F.arrow_udf(FOUND)
    @frugal
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        passages = kept[0] if kept else Passages(items, window)
        kept[:] = [passages]
        for texts in batches:
            found = [passages.find(t.as_py()) for t in texts]
            yield pa.array([{"n_words": n, "hits": [{"first": a, "last": b} for a, b in runs], "items": ids}
                            for n, runs, ids in found], _FOUND_TYPE)
    return scan


_RUN = pa.struct([("first", pa.int64()), ("last", pa.int64())])
_FOUND_TYPE = pa.struct([("n_words", pa.int64()), ("hits", pa.list_(_RUN)), ("items", pa.list_(pa.string()))])


def _covered(runs: Column) -> Column:
    """Words inside at least one run."""
    nothing = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("reached"))
    return F.aggregate(F.array_sort(runs), nothing, lambda done, run: F.struct(
        (done["n"] + F.greatest(F.lit(0), run["last"] - F.greatest(run["first"], done["reached"]))).alias("n"),
        F.greatest(done["reached"], run["last"]).alias("reached")), lambda done: done["n"])


def find_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                  automaton_words: int = AUTOMATON_WORDS) -> DataFrame:
    """Add n_words, hits (runs of word numbers), n_hit, items and contaminated to every document.

    A document's words inside any occurrence of ``window`` consecutive item words are hit; an item with fewer
    words counts whole. Null and wordless texts have no words and are never contaminated; null and wordless items
    match nothing. Items with equal ids count once in ``items``. All other columns stay; those with the names
    of the new ones are replaced. Repeated rows are judged each on their own.
    """
    names = ["n_words", "hits", "n_hit", "items", "contaminated"]
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text").where("text is not null")
    words = items.agg(F.sum(F.length("text") / 2)).first()[0] or 0
    blocks = int(words // automaton_words) + 1
    docs = docs.drop(*names)
    out = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block) if blocks > 1 else items
        found = _scanner([tuple(r) for r in part.collect()], window)(F.col("text"))
        if out is None:
            out = docs.withColumn("_found", found)
        else:
            out = out.withColumn("_more", found).withColumn("_found", F.struct(
                F.col("_found.n_words").alias("n_words"), F.concat("_found.hits", "_more.hits").alias("hits"),
                F.array_union("_found.items", "_more.items").alias("items"))).drop("_more")
        if blocks > 1:  # one automaton at a time in the workers' memory
            out = materialize(out)
    return (out.withColumn("n_hit", _covered(F.col("_found.hits")))
            .select(*docs.columns, F.col("_found.n_words").alias("n_words"), F.col("_found.hits").alias("hits"), "n_hit",
                    F.array_sort("_found.items").alias("items"),
                    ((F.col("n_hit") > 0) & (HIT_SHARE * F.col("n_hit") >= F.col("_found.n_words"))).alias("contaminated")))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, those inside benchmark passages, the items found and whether it is contaminated."""
    found = find_passages(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
