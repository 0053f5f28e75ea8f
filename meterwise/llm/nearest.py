"""Approximate nearest neighbours with pruned neighbour graphs.

Vectors are dealt into shards of bounded size. In each shard a directed graph is built by inserting vectors in batches: a
greedy search for each proposes neighbours, and relaxed distance pruning keeps those that lead in different directions.
A beam search then answers every query on every shard, and the shards' answers are merged.

Equal vectors are one point of the graph, with its smallest ids, so any number of copies costs no more than one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterwise.llm.tables import read_corpus
from meterwise.sources.storage import materialize

NEAREST = 10
SHARD_VECTORS = 4000
DEGREE = 24
BEAM = 64
#: A neighbour is dropped if one already kept is nearer to it by this factor than the point itself.
RELAXED = 1.2
BATCH = 256
#: Distances between proposed neighbours that are held at a time.
PAIRS = 4_000_000
QUERY_EVERY = 100
#: Queries in one block; every task holds one block and one shard.
QUERY_BLOCK = 20_000


def _distances(points: np.ndarray, at: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Squared distances from each query to its own row of points."""
    rows = points[at]
    both = np.matmul(rows, queries[:, :, None])[:, :, 0]
    return np.maximum(0, (rows * rows).sum(axis=2) + (queries * queries).sum(axis=1)[:, None] - 2 * both)


def beam_search(points: np.ndarray, graph: np.ndarray, start: int, queries: np.ndarray, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
    """The best ``beam`` points found for every query and their squared distances; -1 and infinity where fewer were met.

    All queries take a step at the same time: each opens its nearest point that is still closed.
    """
    n = len(queries)
    found, far = np.full((n, beam), -1), np.full((n, beam), np.inf)
    found[:, 0], far[:, 0] = start, _distances(points, np.full((n, 1), start), queries)[:, 0]
    closed, seen = np.zeros((n, beam), dtype=bool), np.zeros((n, len(points) + 1), dtype=bool)
    closed[:, 0] = True
    seen[:, [start, -1]] = True
    active = np.arange(n)
    while len(active):
        best = np.where(closed[active], far[active], np.inf).argmin(axis=1)
        more = closed[active, best] & np.isfinite(far[active, best])
        active, best = active[more], best[more]
        if not len(active):
            break
        closed[active, best] = False
        new = graph[found[active, best]]
        fresh = ~seen[active[:, None], new]
        seen[active[:, None], new] = True
        away = np.where(fresh, _distances(points, new, queries[active]), np.inf)
        far_all = np.concatenate([far[active], away], axis=1)
        order = np.argpartition(far_all, beam - 1, axis=1)[:, :beam]
        far[active] = np.take_along_axis(far_all, order, axis=1)
        found[active] = np.take_along_axis(np.concatenate([found[active], np.where(fresh, new, -1)], axis=1), order, axis=1)
        closed[active] = np.take_along_axis(np.concatenate([closed[active], fresh], axis=1), order, axis=1)
    order = np.argsort(far, axis=1, kind="stable")
    return np.take_along_axis(found, order, axis=1), np.take_along_axis(far, order, axis=1)


def prune(points: np.ndarray, owners: np.ndarray, near: np.ndarray, degree: int = DEGREE, relaxed: float = RELAXED) -> np.ndarray:
    """For every owner at most ``degree`` of its proposed neighbours (-1: none), nearest first and in different directions."""
    step = max(1, PAIRS // near.shape[1] ** 2)
    if len(owners) > step:  # the distances between all proposals of one point are in memory at a time
        return np.concatenate([prune(points, owners[i : i + step], near[i : i + step], degree, relaxed)
                               for i in range(0, len(owners), step)])
    near = np.sort(near, axis=1)
    near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
    near = np.where(near == owners[:, None], -1, near)
    far = np.where(near >= 0, _distances(points, near, points[owners]), np.inf)
    order = far.argsort(axis=1, kind="stable")
    near, far = np.take_along_axis(near, order, axis=1), np.take_along_axis(far, order, axis=1)
    held = points[near]
    size = (held * held).sum(axis=2)
    between = size[:, :, None] + size[:, None, :] - 2 * np.matmul(held, held.transpose(0, 2, 1))
    out, rows = np.full((len(owners), degree), -1), np.arange(len(owners))
    left = np.isfinite(far)
    for k in range(degree):
        best = left.argmax(axis=1)
        some = left[rows, best]
        if not some.any():
            break
        out[some, k] = near[some, best[some]]
        left &= relaxed**2 * between[rows, best] > far
        left[rows, best] = False
    return out


def build_graph(points: np.ndarray) -> tuple[np.ndarray, int]:
    """Out-neighbours of every point (-1: none) and the point where searches start, the one nearest to the mean."""
    n = len(points)
    start = int(((points - points.mean(axis=0)) ** 2).sum(axis=1).argmin())
    graph = np.full((n, DEGREE), -1)
    order = np.random.default_rng(0).permutation(n)
    order = np.concatenate([[start], order[order != start]])
    at, step = 1, 8
    while at < n:
        rows = order[at : at + step]
        found, _ = beam_search(points, graph, start, points[rows])
        # Points inserted together may be each other's neighbours as well.
        inside = _distances(points, np.tile(rows, (len(rows), 1)), points[rows]).argsort(axis=1)[:, 1 : 1 + DEGREE // 2]
        graph[rows] = prune(points, rows, np.concatenate([found, rows[inside]], axis=1))
        _link_back(points, graph, rows)
        at, step = at + len(rows), min(BATCH, 2 * step)
    return graph, start


def _link_back(points: np.ndarray, graph: np.ndarray, rows: np.ndarray) -> None:
    """Make the new points neighbours of those they chose, and prune where that makes too many."""
    source, target = np.repeat(rows, graph.shape[1]), graph[rows].ravel()
    source, target = source[target >= 0], target[target >= 0]
    order = np.argsort(target, kind="stable")
    owners, first, count = np.unique(target[order], return_index=True, return_counts=True)
    wide = np.full((len(owners), count.max(initial=1)), -1)
    wide[np.repeat(np.arange(len(owners)), count), np.arange(len(order)) - np.repeat(first, count)] = source[order]
    graph[owners] = prune(points, owners, np.concatenate([graph[owners], wide], axis=1))


def _search(k: int) -> Callable:
    def run(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        """One shard's points against one block of queries."""
        empty = pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        if not left.num_rows or not right.num_rows:
            return empty
        matrix = lambda t: np.array(t.column("vector").combine_chunks().flatten(), dtype=np.float64).reshape(t.num_rows, -1)
        points, queries = matrix(left), matrix(right)
        graph, start = build_graph(points.astype(np.float32))
        ids = left.column("ids").to_pylist()
        names = right.column("query_id").to_pylist()
        out: list[tuple] = []
        for at in range(0, len(queries), BATCH):
            part = queries[at : at + BATCH]
            found, _ = beam_search(points.astype(np.float32), graph, start, part.astype(np.float32))
            far = ((points[found] - part[:, None, :]) ** 2).sum(axis=2)
            for name, row, away in zip(names[at : at + BATCH], found.tolist(), np.sqrt(far).tolist(), strict=True):
                best = sorted((d, i) for p, d in zip(row, away, strict=True) if p >= 0 for i in ids[p] if i != name)[:k]
                out += [(name, i, d) for d, i in best]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*out, strict=True), empty.schema.types, strict=True)],
                        names=empty.column_names) if out else empty
    return run


def _usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) without null, empty, zero and non-finite vectors and null ids."""
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
            .where("vec_id is not null and vector is not null")
            .where(~F.exists("vector", odd)).where(F.exists("vector", lambda x: x != 0)).distinct())


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = NEAREST, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """For each query its ``k`` nearest vectors by Euclidean distance: query_id, rank, vec_id, score.

    Both tables have vec_id and embedding, all of one length. A vector is never its query's own answer (equal vec_id);
    ties go to the smaller vec_id. Null, empty, zero and non-finite vectors and null ids take no part. Repeated rows count
    once. A query with fewer than ``k`` candidates gets all of them. Other columns are not read.
    """
    # At most k + 1 ids of a vector can be among a query's answers; each task keeps no more before the shuffle.
    copies = Window.partitionBy("vector").orderBy("vec_id")
    points = materialize(_usable(vectors).withColumn("_n", F.row_number().over(copies)).where(F.col("_n") <= k + 1)
                         .groupBy("vector").agg(F.sort_array(F.collect_set("vec_id")).alias("ids")))
    asked = materialize(_usable(queries).select(F.col("vec_id").alias("query_id"), "vector"))
    shards = max(1, -(-points.count() // shard_vectors))
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = points.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int")).withColumn("block", each(blocks))
    spread = asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int")).withColumn("shard", each(shards))
    found = dealt.groupBy("shard", "block").cogroup(spread.groupBy("shard", "block")).applyInArrow(
        _search(k), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score")).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
