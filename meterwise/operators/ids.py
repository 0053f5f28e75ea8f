"""Gap-free sequential ids in a stated order, without a single-partition sort.

Exact copies are first collapsed into one row with a copy count (a partial aggregation, so
even a copy group holding a third of the table shuffles one row per task). The distinct
rows are range-partitioned on the order columns, sorted inside each partition and
checkpointed so partition numbers and positions are stable. Each partition's total copy
count (one small row per partition) gives its offset, a running sum inside the partition
gives each row's first id, and the copies are expanded back. A run of copies longer than
``chunk`` is cut into chunks that are spread over tasks before expanding, so no task
generates a hot group alone.

The result depends only on the order, not on how the input was partitioned; rows tied on
every order column take consecutive ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.storage import materialize

_POSITION_BITS = 33
CHUNK = 1 << 20


def sequential_ids(df: DataFrame, order: Sequence[str | Column], id_col: str = "seq",
                   start: int | Column = 0, partitions: int | None = None, max_id: int | None = None,
                   chunk: int = CHUNK, distinct_rows: bool = False) -> DataFrame:
    """Add ``id_col`` numbering the rows ``start + 1`` … ``start + n`` in ``order``.

    With ``max_id``, only rows whose id is at most ``max_id`` are produced. Callers whose
    rows are known to be distinct pass ``distinct_rows=True`` to skip collapsing copies;
    each row's position in its sorted, checkpointed range partition is then its offset.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = df.columns
    order = list(order)
    runs = df.withColumn("_copies", F.lit(1).cast("long")) if distinct_rows else (
        df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies")))
    ranged = materialize(runs.repartitionByRange(n_parts, *order).sortWithinPartitions(*order))
    pid = F.spark_partition_id().cast("long")
    tagged = (ranged.withColumn("_pid", pid)
              .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(pid, _POSITION_BITS)))
    totals = tagged.groupBy("_pid").agg(F.sum("_copies").alias("_n"))
    # One row per partition, so this single-partition window is bounded by the partition count.
    offsets = totals.select(
        "_pid", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0)).alias("_off"))
    inside = Window.partitionBy("_pid").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    start_col = start if isinstance(start, Column) else F.lit(int(start))
    before = F.col("_pos") if distinct_rows else F.coalesce(F.sum("_copies").over(inside), F.lit(0))
    firsts = (tagged.join(F.broadcast(offsets), "_pid")
              .withColumn("_first", start_col + F.col("_off") + before + 1))
    count = F.col("_copies")
    if max_id is not None:
        firsts = firsts.where(F.col("_first") <= F.lit(max_id))
    if distinct_rows:  # no copies to expand
        return firsts.select(*cols, F.col("_first").cast("long").alias(id_col))
    if max_id is not None:
        count = F.least(count, F.lit(max_id) - F.col("_first") + 1)
    firsts = firsts.withColumn("_take", count.cast("long"))
    small = firsts.where(F.col("_take") <= chunk).withColumn("_k", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_take") - 1)))
    big = (firsts.where(F.col("_take") > chunk)
           .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"),
                                                      F.floor((F.col("_take") - 1) / F.lit(chunk)).cast("long"))))
           .repartition("_pid", "_pos", "_chunk")
           .withColumn("_k", F.explode(F.sequence(F.col("_chunk") * chunk,
                                                  F.least(F.col("_take"), (F.col("_chunk") + 1) * chunk) - 1)))
           .drop("_chunk"))
    out = small.unionByName(big)
    return out.select(*cols, (F.col("_first") + F.col("_k")).cast("long").alias(id_col))
