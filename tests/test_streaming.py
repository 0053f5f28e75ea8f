"""Stream jobs stopped and restarted over a growing feed equal the batch result, with no
record lost or repeated. The feed files are cut from the smallest usage and billing tables;
a slice is written twice to stand for a re-sent file."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from meterwise.operators.usage import monthly_expected, rated_usage
from meterwise.sources.raw import RawTables
from meterwise.streaming import jobs

from .conftest import same_rows


def write_feed(src: str, folder: str, key: str, parts: range, pieces: int = 6) -> None:
    table = pq.read_table(src).sort_by(key)
    step = -(-table.num_rows // pieces)
    os.makedirs(folder, exist_ok=True)
    for i in parts:
        pq.write_table(table.slice(i * step, step), f"{folder}/part-{i:03d}.parquet")


def test_usage_rating_and_totals_survive_restart(spark, small_dir, scratch):
    feed = f"{scratch}/feed"
    write_feed(f"{small_dir}/fact_usage.parquet", feed, "usage_id", range(0, 3))
    pq.write_table(pq.read_table(f"{feed}/part-001.parquet"), f"{feed}/part-001-resent.parquet")
    out_rate, out_month = f"{scratch}/rate", f"{scratch}/month"
    jobs.usage_stream_rating(spark, small_dir, out_dir=out_rate, source=feed, max_files_per_trigger=1)
    jobs.usage_stream_monthly_expected(spark, small_dir, out_dir=out_month, source=feed, max_files_per_trigger=2)
    write_feed(f"{small_dir}/fact_usage.parquet", feed, "usage_id", range(3, 6))
    rated = jobs.usage_stream_rating(spark, small_dir, out_dir=out_rate, source=feed, max_files_per_trigger=1)
    again = jobs.usage_stream_rating(spark, small_dir, out_dir=out_rate, source=feed)
    monthly = jobs.usage_stream_monthly_expected(spark, small_dir, out_dir=out_month, source=feed)
    raw = RawTables(spark, small_dir)
    want = rated_usage(raw.usage, raw.tariffs).dropDuplicates(["usage_id"])
    assert same_rows(rated.collect(), want.select(*rated.columns).collect())
    assert again.count() == rated.count()
    want_m = (monthly_expected(want).join(want.groupBy("customer_id", F.trunc("usage_date", "month").alias("m"))
                                          .agg(F.count(F.lit(1)).alias("records"), F.max("usage_id").alias("last_usage_id")),
                                          ["customer_id", "m"]))
    assert same_rows(monthly.collect(), want_m.select(*monthly.columns).collect())


def test_duplicate_alerts_emitted_once_across_restart(spark, small_dir, scratch):
    feed = f"{scratch}/bills"
    write_feed(f"{small_dir}/fact_billing.parquet", feed, "bill_id", range(0, 4))
    out = f"{scratch}/alerts"
    jobs.billing_stream_duplicate_alerts(spark, small_dir, out_dir=out, source=feed, max_files_per_trigger=1)
    write_feed(f"{small_dir}/fact_billing.parquet", feed, "bill_id", range(4, 6))
    alerts = jobs.billing_stream_duplicate_alerts(spark, small_dir, out_dir=out, source=feed, max_files_per_trigger=1)
    bills = RawTables(spark, small_dir).billing.dropDuplicates(["bill_id"]).withColumn(
        "m", F.trunc("bill_month", "month"))
    first = bills.groupBy("customer_id", "m", "bill_line_hash").agg(F.min("bill_id").alias("first_bill_id"))
    want = (bills.join(first, ["customer_id", "m", "bill_line_hash"]).where(F.col("bill_id") > F.col("first_bill_id"))
            .select("bill_id", "customer_id", F.col("m").alias("bill_month"), "bill_line_hash", "billed_amount",
                    "first_bill_id"))
    got = alerts.collect()
    assert len({r.bill_id for r in got}) == len(got)
    assert same_rows(got, want.collect())


def test_daily_totals_update_earlier_days_across_restart(spark, small_dir, scratch):
    feed = f"{scratch}/feed"
    write_feed(f"{small_dir}/fact_usage.parquet", feed, "usage_id", range(0, 2))
    out = f"{scratch}/daily"
    jobs.usage_stream_daily_totals(spark, small_dir, out_dir=out, source=feed, max_files_per_trigger=1)
    write_feed(f"{small_dir}/fact_usage.parquet", feed, "usage_id", range(2, 6))
    daily = jobs.usage_stream_daily_totals(spark, small_dir, out_dir=out, source=feed, max_files_per_trigger=2)
    raw = RawTables(spark, small_dir)
    want = (rated_usage(raw.usage, raw.tariffs).dropDuplicates(["usage_id"])
            .groupBy("customer_id", "usage_date").agg(F.count(F.lit(1)).alias("records"),
                                                      F.sum("expected_charge").alias("charge")))
    assert same_rows(daily.collect(), want.select(*daily.columns).collect())
