"""Exact-size, repeatable samples without replacement.

Each row gets a seeded 64-bit hash of its content and of its number among exact copies; the
sample is the ``k`` rows with the smallest ``(hash, content)``. Ranking every row would sort
the whole input, so rows are first counted per hash bucket (the top 16 bits; at most 65,536
counts) to find the bucket where the ``k``-th row falls, and only rows up to that bucket are
ranked. Every row has the same chance, copies included, and the draw depends only on the
content and the seed, never on the partitioning or the row order.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.storage import materialize
from .ids import sequential_ids

COPY_CHUNK = 1 << 16


def sample_size(n: int, rate: float | Decimal) -> int:
    """max(1, floor(n × rate)) for n > 0, else 0, in exact decimal arithmetic."""
    if n <= 0:
        return 0
    return max(1, math.floor(Decimal(n) * Decimal(str(rate))))


def numbered_copies(df: DataFrame, chunk: int = COPY_CHUNK) -> DataFrame:
    """The same rows with ``_copy``, which numbers exact copies from 0.

    Copies are counted before the shuffle; long runs are spread over tasks in chunks before they are expanded.
    """
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    expand = lambda rows, first, last: rows.withColumn("_copy", F.explode(F.sequence(first, last)))
    few = expand(counted.where(F.col("_copies") <= chunk), F.lit(0).cast("long"), F.col("_copies") - 1)
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_copies") - 1, F.lit(chunk).cast("long")))
    many = counted.where(F.col("_copies") > chunk).withColumn("_start", starts).repartition("_start", *df.columns)
    many = expand(many, F.col("_start"), F.least(F.col("_start") + chunk, F.col("_copies")) - 1)
    return few.select(*df.columns, "_copy").unionByName(many.select(*df.columns, "_copy"))


def in_exact_sample(rows: DataFrame, rate: float | Decimal, seed: int) -> Column:
    """Condition that holds for the rows that `exact_size_sample` draws from ``rows``, which must all differ.

    Rows are only read, not sent between tasks: the condition compares each with the last one drawn.
    """
    hashed = F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in rows.columns], F.lit(0).cast("long"))
    bucket = F.shiftright(hashed, 48)
    counts = sorted(tuple(r) for r in rows.groupBy(bucket.alias("_b")).count().collect())  # at most 65,536 buckets
    left = sample_size(sum(n for _, n in counts), rate)
    if left == 0:
        return F.lit(False)
    for cutoff, n in counts:
        if left <= n:
            break
        left -= n
    content = F.struct(*rows.columns)
    last = (rows.where(bucket == F.lit(cutoff)).select(F.struct(hashed.alias("hash"), content.alias("row")).alias("r"))
            .orderBy("r").limit(left).agg(F.max("r").alias("r")).first()["r"])
    same = F.struct(*[F.lit(last["row"][f.name]).cast(f.dataType).alias(f.name) for f in rows.schema.fields])
    return (hashed < F.lit(last["hash"])) | ((hashed == F.lit(last["hash"])) & (content <= same))


def exact_size_sample(df: DataFrame, rate: float | Decimal, seed: int, columns: list[str] | None = None,
                      size: int | None = None) -> DataFrame:
    """Draw exactly ``sample_size(n, rate)`` rows (or ``size`` rows when given)."""
    columns = columns or df.columns
    hashed = (numbered_copies(df).withColumn("_h", F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in columns], "_copy"))
              .withColumn("_b", F.shiftright(F.col("_h"), 48)))
    counts = hashed.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    # At most 65,536 buckets, so this single-partition window is bounded.
    w = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    # Kept, as it is read twice and each time would send all rows between tasks again.
    cum = materialize(counts.select("_b", F.sum("_n").over(w).alias("_cum"), F.sum("_n").over(Window.partitionBy()).alias("_total")))
    total_row = cum.select(F.max("_total")).first()
    n = int(total_row[0] or 0)
    k = sample_size(n, rate) if size is None else min(int(size), n)
    if k == 0:
        return df.limit(0)
    cutoff = cum.where(F.col("_cum") >= k).agg(F.min("_b")).first()[0]
    candidates = hashed.where(F.col("_b") <= F.lit(cutoff))
    ranked = sequential_ids(candidates, ["_h", *columns, "_copy"], id_col="_rank", max_id=k)
    return ranked.select(*df.columns)
