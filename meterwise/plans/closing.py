"""The month-end close: usage is split into rated and quarantined records, published, and accounted for against the bills.

A close reads the months that it is given, in one pass, and writes each usage record once: rated, or in quarantine with its
reason. Daily usage and the month's account come from what was written. Only then does each month become visible, in one step,
so readers see the last complete close of every month. Months can be closed in any order and again (after late usage, say), and a
close that was stopped is simply run again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.calendar import DEFAULT_PERIOD, BillingPeriod, add_months, month_start
from ..functions.labels import is_code
from ..operators.tariffs import rate_usage
from ..sources.raw import RawTables
from ..sources.storage import job_dir
from ..sources.versions import VersionedTables, read_months
from .assurance import one_line_per_bill, usage_reasons
from .reconciliation import SUM_MONEY

RATED, QUARANTINED = "rated", "quarantined"
COUNT, GAP_MONEY = T.LongType(), T.DecimalType(23, 2)
ACCOUNT = T.StructType([
    T.StructField("m", T.DateType()), T.StructField("raw_records", COUNT), T.StructField("repeat_records", COUNT),
    T.StructField("quarantined_records", COUNT), T.StructField("rated_records", COUNT), T.StructField("rated_amt", SUM_MONEY),
    T.StructField("issued_lines", COUNT), T.StructField("issued_amt", SUM_MONEY), T.StructField("gap_amt", GAP_MONEY)])
DAILY = T.StructType([
    T.StructField("customer_id", T.StringType()), T.StructField("usage_date", T.DateType()), T.StructField("records", COUNT),
    T.StructField("daily_charge", SUM_MONEY), T.StructField("usage_month", T.DateType())])


def in_months(date: str, months: list[dt.date] | None) -> Column:
    """Whether a date lies in one of the months (any, without ``months``); the bounds reach the Parquet scan."""
    if months is None:
        return F.col(date).isNotNull()
    return ((F.col(date) >= F.lit(min(months))) & (F.col(date) < F.lit(add_months(max(months), 1)))
            & month_start(date).isin([F.lit(m) for m in months]))


def months_with_rows(raw: RawTables) -> list[dt.date]:
    """The calendar months in which there is usage or a bill."""
    dates = raw.usage.select(month_start("usage_date").alias("m")).union(raw.billing.select(month_start("bill_month").alias("m")))
    return [r.m for r in dates.distinct().where("m is not null").orderBy("m").collect()]


def classified_usage(raw: RawTables, months: list[dt.date] | None, period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Every usage record of the months once, rated or with the reason why it is not, and how many copies of it there are."""
    judged = rate_usage(usage_reasons(raw.usage.where(in_months("usage_date", months)), raw.customers, raw.tariffs, period), raw.tariffs)
    rated = F.col("reason").isNull()
    rows = judged.select(*raw.usage.columns, "reason", F.when(rated, F.col("expected_charge")).alias("expected_charge"))
    return (rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies"))
            .withColumn("status", F.when(rated, RATED).otherwise(QUARANTINED)).withColumn("usage_month", month_start("usage_date")))


def month_accounts(usage: DataFrame, billing: DataFrame) -> DataFrame:
    """One row for each month: its records by what became of them, and the rated against the issued amount."""
    def records(status: str) -> Column:
        return F.count(F.when(F.col("status") == status, 1))

    used = usage.groupBy(F.col("usage_month").alias("m")).agg(
        F.sum("copies").alias("raw_records"), (F.sum("copies") - F.count("copies")).alias("repeat_records"),
        records(QUARANTINED).alias("quarantined_records"), records(RATED).alias("rated_records"), F.sum("expected_charge").alias("rated_amt"))
    lines = billing.select("bill_id", month_start("bill_month").alias("m"), is_code("charge_type", "USAGE").alias("_usage"), "billed_amount")
    issued = one_line_per_bill(lines).groupBy("m").agg(
        F.count(F.when(F.col("_usage"), 1)).alias("issued_lines"), F.sum(F.when(F.col("_usage"), F.col("billed_amount"))).alias("issued_amt"))
    both = used.join(issued, "m", "full")
    filled = both.select("m", *[F.coalesce(F.col(f.name), F.lit(0)).cast(f.dataType).alias(f.name) for f in ACCOUNT.fields[1:-1]])
    return filled.select("*", (F.col("issued_amt") - F.col("rated_amt")).cast(GAP_MONEY).alias("gap_amt"))


def close_months(raw: RawTables, store: VersionedTables, months: list[dt.date] | None = None,
                 period: BillingPeriod = DEFAULT_PERIOD) -> None:
    """Close ``months`` (first days), or all with usage or bills; other months stay as they are."""
    spark = raw.spark
    run = store.new_run()
    parts = months or months_with_rows(raw)
    usage = classified_usage(raw, months, period)
    usage.sortWithinPartitions("status", "usage_month").write.partitionBy("status", "usage_month").parquet(f"{run}/usage")
    written = spark.read.schema(usage.schema).parquet(f"{run}/usage")
    daily = (written.where(F.col("status") == RATED).groupBy("customer_id", "usage_date", "usage_month")
             .agg(F.count(F.lit(1)).alias("records"), F.sum("expected_charge").cast(SUM_MONEY).alias("daily_charge")))
    daily.sortWithinPartitions("usage_month").write.partitionBy("usage_month").parquet(f"{run}/usage_daily")
    account = month_accounts(written, raw.billing.where(in_months("bill_month", months)))
    account.coalesce(1).write.parquet(f"{run}/account")
    store.publish(run, [m.isoformat() for m in parts])


def closed_accounts(store: VersionedTables) -> DataFrame:
    """The account of every closed month."""
    return read_months(store, "account", store.spark.createDataFrame([], ACCOUNT), "m")


def closed_daily_usage(store: VersionedTables) -> DataFrame:
    """Charge per customer and day over all closed months."""
    return read_months(store, "usage_daily", store.spark.createDataFrame([], DAILY), "usage_month")


def month_end_close(spark: SparkSession, data_dir: str, out_dir: str | None = None, months: list[dt.date] | None = None,
                    period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Close the given months, or all, and return the account of every month closed so far."""
    store = VersionedTables(spark, job_dir(spark, "month_end_close", out_dir, data_dir))
    close_months(RawTables(spark, data_dir), store, months, period)
    return closed_accounts(store)
