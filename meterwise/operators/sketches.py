"""Approximate aggregates with stated error bounds.

``approx_distinct_by`` builds a mergeable HyperLogLog sketch per group (Spark's
``hll_sketch_agg``, 2^16 registers, about 0.4% relative standard error; the sketch is one
binary value per group, so partial aggregation stays cheap), then recounts exactly the
groups whose estimate is small, so small groups are exact and the exact pass only reads
their (few) rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HLL_LG_K = 16
EXACT_BELOW = 2000


def approx_distinct_by(df: DataFrame, group_col: Column | str, value_col: str, out_col: str,
                       lg_k: int = HLL_LG_K, exact_below: int = EXACT_BELOW) -> DataFrame:
    """Per group: row count and an estimate of distinct ``value_col``, exact for small groups."""
    g = F.col(group_col) if isinstance(group_col, str) else group_col
    keyed = df.select(g.alias("_g"), F.col(value_col).alias("_v"))
    est = keyed.groupBy("_g").agg(F.count(F.lit(1)).alias("records"),
                                  F.hll_sketch_estimate(F.hll_sketch_agg("_v", lg_k)).alias("_est"))
    small = est.where(F.col("_est") < exact_below).select("_g")
    exact = (keyed.join(F.broadcast(small), "_g", "left_semi")  # only groups under the threshold
             .groupBy("_g").agg(F.count_distinct("_v").alias("_exact")))
    return (est.join(exact, "_g", "left")
            .select(F.col("_g"), "records", F.coalesce("_exact", "_est").cast("long").alias(out_col)))
