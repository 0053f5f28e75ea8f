"""Usage rating jobs: the rated usage fact, and an idempotent merge of usage batches.

The rated fact is partitioned by usage month. The merge keeps a table keyed by usage_id: each batch
appends its rows and the newest row of an id wins, so merging a batch again, or resuming after a
stop, leaves exactly one row per usage_id.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.calendar import month_start
from ..operators.usage import rated_usage
from ..sources.raw import RawTables
from ..sources.schemas import MONEY, RAW_SCHEMAS
from ..sources.storage import job_dir, publish_table
from ..sources.versions import MergedTable

RATED_COLUMNS = ["usage_id", "customer_id", "usage_date", "event_type", "units", "plan_id", "expected_charge"]


def usage_rating(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rate every usage record and publish the rated fact partitioned by usage month."""
    raw = RawTables(spark, data_dir)
    rated = rated_usage(raw.usage, raw.tariffs).select(*RATED_COLUMNS)
    out = job_dir(spark, "usage_rating", out_dir)
    published = publish_table(rated.withColumn("usage_month", month_start("usage_date")), out,
                              partition_by=["usage_month"])
    return published.select(*RATED_COLUMNS)


def rated_table(spark: SparkSession, target: str) -> MergedTable:
    """The rated usage table at ``target``, keyed by usage_id."""
    schema = T.StructType([*RAW_SCHEMAS["fact_usage"], T.StructField("expected_charge", MONEY)])
    return MergedTable(spark, target, schema, ["usage_id"])


def merge_usage_batch(batch: DataFrame, tariffs: DataFrame, table: MergedTable) -> None:
    """Merge one batch of usage rows into ``table`` by usage_id: replace if present, else insert."""
    table.merge(rated_usage(batch.dropDuplicates(["usage_id"]), tariffs))


def rated_usage_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None, batches: int = 5,
                       seed: int = 7) -> DataFrame:
    """Merge the usage table in consecutive usage_id batches, in shuffled order with one batch
    merged twice, and return the target: one row per distinct usage_id."""
    raw = RawTables(spark, data_dir)
    table = rated_table(spark, job_dir(spark, "rated_usage_upsert", out_dir, data_dir))
    bounds = raw.usage.agg(F.min("usage_id"), F.max("usage_id")).first()
    lo, hi = bounds[0], bounds[1]
    if lo is not None:
        step = max(1, (hi - lo + batches) // batches)
        ranges = [(lo + i * step, min(hi, lo + (i + 1) * step - 1)) for i in range(batches) if lo + i * step <= hi]
        order = ranges[:]
        random.Random(seed).shuffle(order)
        order.append(order[0])
        for a, b in order:
            batch = raw.usage.where((F.col("usage_id") >= a) & (F.col("usage_id") <= b))
            merge_usage_batch(batch, raw.tariffs, table)
    return table.read()
