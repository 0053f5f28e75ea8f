"""Ranked lexical search for many queries at once, sharing the work that the queries have in common.

A document's score for a query is a sum over the query's terms, so terms that several queries share need adding up only once.
Sets of terms found together in two or more queries become nodes of a graph whose leaves are single terms; each node is the sum
of two others, and a query is the sum of the few nodes that are left of it. Documents are read once and kept as counts of
query terms. They are scored in blocks: one row of partial scores for each node, the query rows from those, and only the best
documents of each query leave a task.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterwise.llm.decontamination import words_of
from meterwise.llm.tables import read_corpus
from meterwise.sources.storage import materialize

TOP = 20
#: Characters of query text in one graph; longer query sets are searched for in several blocks.
BLOCK_CHARS = 2_000_000
#: Partial scores held at a time in a task.
CELLS = 2_000_000
#: A term's score levels off with its count: this is the count's scale, and how far a text's length (in hundredths) moves it.
SATURATION, LENGTH_SHARE = 12, 25
#: Texts are split into words this many characters at a time.
PART_CHARS = 1_000_000
COUNTED = "struct<n:bigint,terms:array<int>,counts:array<int>>"


@dataclass(frozen=True)
class Sharing:
    """Which sums the queries of a block are made of.

    Leaf k stands for term ``leaves[k][0]`` taken ``leaves[k][1]`` times. Each round of ``sums`` adds pairs of earlier nodes
    and numbers the results on from the last node; ``queries`` has the nodes that make up each query.
    """
    leaves: list[tuple[int, int]]
    sums: list[list[tuple[int, int]]]
    queries: list[list[int]]


def share_terms(bags: Iterable[dict[int, int]]) -> Sharing:
    """Find term sets that queries share: pairs of neighbours found in several queries are joined, again and again.

    Terms that many queries have come first in each, so that common sets lie side by side. A round takes each query once
    from left to right; every joined pair shortens at least two queries, so the search ends.
    """
    bags = [list(bag.items()) for bag in bags]
    spread = Counter(leaf for bag in bags for leaf in bag)
    leaves = sorted(spread, key=lambda leaf: (-spread[leaf], leaf))
    number = {leaf: k for k, leaf in enumerate(leaves)}
    queries = [sorted(number[leaf] for leaf in bag) for bag in bags]
    sums: list[list[tuple[int, int]]] = []
    nodes = len(leaves)
    while True:
        found = Counter(pair for nodes_of in queries for pair in zip(nodes_of, nodes_of[1:], strict=False))
        taken: Counter = Counter()
        plans = []
        for nodes_of in queries:
            plan, at = [], 0
            while at < len(nodes_of):
                pair = tuple(nodes_of[at : at + 2])
                better = found[tuple(nodes_of[at + 1 : at + 3])] if at + 2 < len(nodes_of) else 0
                if found[pair] > 1 and found[pair] >= better:
                    plan.append(pair)
                    taken[pair] += 1
                    at += 2
                else:
                    plan.append(nodes_of[at])
                    at += 1
            plans.append(plan)
        joined = {pair: nodes + k for k, pair in enumerate(p for p, n in taken.items() if n > 1)}
        if not joined:
            return Sharing(leaves, sums, queries)
        sums.append(list(joined))
        nodes += len(joined)
        queries = [[node for part in plan for node in ([part] if isinstance(part, int) else [joined[part]] if part in joined else part)]
                   for plan in plans]


def _parts(text: str) -> Iterator[str]:
    """A text in parts that end before a blank."""
    at = 0
    while at < len(text):
        end = text.find(" ", at + PART_CHARS)
        yield text[at : end if end > 0 else len(text)]
        at = end if end > 0 else len(text)


def _counter(vocabulary: dict[bytes, int]) -> Callable[[Column], Column]:
    """Number of terms in each text, and how often it has each term of the vocabulary."""
    @F.arrow_udf(COUNTED)
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sizes, terms, counts, ends = [], [], [], [0]
            for text in texts:
                found: Counter = Counter()
                for part in _parts(text.as_py() or ""):
                    found.update(map(vocabulary.get, words_of(part)))
                sizes.append(found.total())
                found.pop(None, None)
                terms.extend(found.keys())
                counts.extend(found.values())
                ends.append(len(terms))
            offsets = pa.array(ends, pa.int32())
            yield pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(offsets, pa.array(terms, pa.int32())),
                                              pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int32()))], ["n", "terms", "counts"])
    return count


def _best(scores: np.ndarray, top: int) -> np.ndarray:
    """Places of the ``top`` highest scores above 0, highest first, equal ones in their order."""
    places = np.flatnonzero(scores > 0)
    if len(places) > top:
        least = np.partition(scores[places], -top)[-top]
        places = places[scores[places] >= least]
    return places[np.argsort(-scores[places], kind="stable")][:top]


def _scorer(sharing: Sharing, weights: np.ndarray, documents: int, words: int, top: int) -> Callable:
    """The best rows of a partition for each query; rows come in the order that decides between equal scores."""
    term_of = np.array([term for term, _ in sharing.leaves], dtype=np.int64)
    times = np.array([n for _, n in sharing.leaves], dtype=np.int64)
    rounds = [np.array(pairs, dtype=np.int64) for pairs in sharing.sums]
    nodes = len(term_of) + sum(map(len, rounds))
    block = max(1, CELLS // max(1, nodes))

    def score(sizes: np.ndarray, bounds: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> Iterator[np.ndarray]:
        """Scores of a block of documents, query by query."""
        rows = np.repeat(np.arange(len(sizes)), np.diff(bounds))
        length = np.array([100 - LENGTH_SHARE + LENGTH_SHARE * n * documents // words for n in sizes.tolist()], dtype=np.int64)
        by_term = np.zeros((len(weights), len(sizes)), dtype=np.int64)
        by_term[terms, rows] = weights[terms] * (1_000_000_000 * counts // (1000 * counts + SATURATION * length[rows]))
        partial = np.empty((nodes, len(sizes)), dtype=np.int64)
        partial[: len(term_of)] = by_term[term_of] * times[:, None]
        done = len(term_of)
        for pairs in rounds:
            partial[done : done + len(pairs)] = partial[pairs[:, 0]] + partial[pairs[:, 1]]
            done += len(pairs)
        return (partial[nodes_of].sum(axis=0) for nodes_of in sharing.queries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in sharing.queries]  # scores, places in the partition
        ids: dict[int, object] = {}
        seen, id_type = 0, None
        for batch in batches:
            doc_ids, sizes, terms, counts = batch.columns
            id_type = doc_ids.type
            for at in range(0, len(batch), block):
                part = slice(at, min(at + block, len(batch)))
                lists = terms.slice(at, part.stop - at)
                bounds = lists.offsets.to_numpy().astype(np.int64)
                inside = slice(bounds[0], bounds[-1])
                scored = score(sizes.to_numpy()[part], bounds, terms.values.to_numpy()[inside].astype(np.int64),
                               counts.values.to_numpy()[inside].astype(np.int64))
                for query, new in enumerate(scored):
                    scores, places = best[query]
                    if len(scores) == top and new.max() <= scores[-1]:
                        continue  # an equal score loses against an earlier row
                    fresh = _best(new, top)
                    both = np.concatenate([scores, new[fresh]]), np.concatenate([places, seen + at + fresh])
                    order = _best(both[0], top)
                    best[query] = both[0][order], both[1][order]
                needed = {int(p) for _, places in best for p in places if p >= seen + at}
                ids.update((p, doc_ids[p - seen].as_py()) for p in needed)
            seen += len(batch)
            if len(ids) > 4 * top * len(best):
                held = {int(p) for _, places in best for p in places}
                ids = {p: i for p, i in ids.items() if p in held}
        rows = [(query, ids[int(p)], int(s)) for query, (scores, places) in enumerate(best) for s, p in zip(scores, places, strict=True)]
        if rows:
            queries, names, scores = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(queries, pa.int32()), pa.array(names, id_type), pa.array(scores, pa.int64())],
                                             names=["query", "doc_id", "score"])
    return run


def search_documents(docs: DataFrame, items: DataFrame, top: int = TOP, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The ``top`` highest-scoring documents of each item: item_id, rank (from 1), doc_id, score.

    Terms are runs of letters, digits and signs outside ASCII, with A-Z as a-z. A term counts for more the fewer documents have it
    and the more often a document does, less so in long documents; all sums are integers, so results repeat exactly. Equal scores
    rank by ascending doc_id, null last. Documents without a common term have no score and are left out.

    Null and wordless texts have no terms. Texts of items with equal ids count as one text, exact repeats of an item once.
    Repeated documents rank each on their own. Empty tables give no rows. Other columns are not read. An item's own
    terms must fit into memory; documents of any length are counted whole.
    """
    spark = docs.sparkSession
    id_types = [t.schema[c].dataType.simpleString() for t, c in ((items, "item_id"), (docs, "doc_id"))]
    items = items.select("item_id", F.col("text").cast("string")).where("text is not null").distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(chars // block_chars) + 1
    results = []
    for number in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == number)
        bags: dict[object, Counter] = {}
        vocabulary: dict[bytes, int] = {}
        for item_id, text in part.collect():
            bags.setdefault(item_id, Counter()).update(vocabulary.setdefault(w, len(vocabulary)) for w in words_of(text))
        if not vocabulary:
            continue
        # Sorted by id, an earlier row of a partition wins against a later one of the same score.
        counted = materialize(docs.select("doc_id", _counter(vocabulary)(F.col("text").cast("string")).alias("c"))
                              .select("doc_id", "c.*").where("n > 0").sortWithinPartitions(F.asc_nulls_last("doc_id")))
        documents, words = counted.agg(F.count("n"), F.sum("n")).first()
        if not documents:
            continue
        holders = np.zeros(len(vocabulary), dtype=np.int64)
        for term, n in counted.select(F.explode("terms").alias("t")).groupBy("t").count().collect():
            holders[term] = n
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holders.tolist()], dtype=np.int64)
        score = _scorer(share_terms(bags.values()), weights, documents, words, top)
        best = counted.mapInArrow(score, f"query int, doc_id {id_types[1]}, score long")
        names = spark.createDataFrame(list(enumerate(bags)), f"query int, item_id {id_types[0]}")
        results.append(best.join(F.broadcast(names), "query"))  # one row for each item of the block
    if not results:
        return spark.createDataFrame([], f"item_id {id_types[0]}, rank int, doc_id {id_types[1]}, score long")
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def benchmark_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that best match each benchmark item."""
    return search_documents(read_corpus(spark, data_dir, "documents"), read_corpus(spark, data_dir, "benchmark"))


#: What `benchmark_ranking` returns, stated for DuckDB over the two tables.
RANKING_SQL = r"""
-- The 20 documents that best match each benchmark item, by integer scores.
WITH words AS (
  SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                           '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS term
  FROM documents
), sizes AS (
  SELECT doc_id, count(*) AS n FROM words GROUP BY doc_id
), corpus AS (
  SELECT count(*) AS docs, sum(n)::BIGINT AS total FROM sizes
), counts AS (
  SELECT doc_id, term, count(*) AS tf FROM words GROUP BY doc_id, term
), weights AS (
  SELECT term, floor(1000 * ln((2 * docs + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS w
  FROM counts, corpus GROUP BY term, docs
), wanted AS (
  SELECT item_id, term, count(*) AS times
  FROM (SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                                  '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS term FROM benchmark)
  GROUP BY item_id, term
), scores AS (
  SELECT item_id, doc_id, sum(times * w * ((1000000000 * tf) // (1000 * tf + 12 * (75 + (25 * n * docs) // total))))::BIGINT AS score
  FROM wanted JOIN weights USING (term) JOIN counts USING (term) JOIN sizes USING (doc_id), corpus
  GROUP BY item_id, doc_id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 20
"""
