"""Join helpers that keep broadcasts bounded and hot keys spread out.

``broadcast_if_small`` hints a broadcast only after checking that the side has at most
``max_rows`` rows; beyond that the join is left to Spark's shuffle strategies.

``lookup_join`` joins a large fact table to a dimension on a key where one key may own a
large share of the fact rows (a machine-to-machine fleet account owns about a tenth of
all usage). Keys holding at least ``hot_fraction`` of the rows are found with a
partially aggregated count; there can be at most ``1 / hot_fraction`` of them, so their
dimension rows are broadcast and the hot fact rows never shuffle. The remaining rows
take an ordinary shuffle join. The union is exactly the plain join.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SMALL_TABLE_ROWS = 1_000_000
ROWS_PER_TASK = 1_000_000


def tasks_for(rows: DataFrame) -> int:
    """Partitions for a shuffle of ``rows``: one per core at least, and about ``ROWS_PER_TASK`` rows in each.

    Left alone, Spark sizes them by compressed bytes. Usage and bills compress so well that one task would then hold,
    sort and aggregate tens of millions of rows.
    """
    return max(rows.sparkSession.sparkContext.defaultParallelism, rows.count() // ROWS_PER_TASK + 1)


def broadcast_if_small(df: DataFrame, max_rows: int = SMALL_TABLE_ROWS) -> DataFrame:
    """Hint a broadcast when ``df`` has at most ``max_rows`` rows; otherwise return it unchanged."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def find_hot_keys(facts: DataFrame, key: str, hot_fraction: float = 0.001) -> list:
    """Keys owning at least ``hot_fraction`` of the rows; at most ``1 / hot_fraction`` of them."""
    total = facts.count()
    if total == 0:
        return []
    threshold = max(2, math.ceil(total * hot_fraction))
    rows = (facts.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") >= threshold).select(key).collect())
    return [r[0] for r in rows]


def lookup_join(facts: DataFrame, dim: DataFrame, key: str, how: str = "left",
                hot_fraction: float = 0.001, hot_keys: list | None = None) -> DataFrame:
    """Join ``facts`` to ``dim`` on ``key`` with hot keys served by a bounded broadcast."""
    if hot_keys is None:
        hot_keys = find_hot_keys(facts, key, hot_fraction)
    if not hot_keys:
        return facts.join(dim, key, how)
    is_hot = F.coalesce(F.col(key).isin(hot_keys), F.lit(False))
    hot = facts.where(is_hot).join(F.broadcast(dim.where(is_hot)), key, how)
    cold = facts.where(~is_hot).join(dim.where(~is_hot), key, how)
    return hot.unionByName(cold)
