"""Usage and revenue trends, rolling windows, outliers and approximate dashboards.

Windows run per subscriber over customer-day rows (at most one per calendar day each),
so no window partition grows with a subscriber's raw record count. Labels (segment,
region) are joined after usage and bills are pre-aggregated per customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.calendar import DEFAULT_PERIOD, BillingPeriod, in_period, month_start
from ..functions.labels import is_code, staged
from ..operators.calendar import date_dimension
from ..operators.joins import tasks_for
from ..operators.sketches import approx_distinct_by
from ..operators.usage import daily_charges, rated_usage, rolling_by_days, rolling_by_rows
from ..sources.raw import RawTables
from .assurance import customer_labels
from .churn import exact_mean
from .reconciliation import SUM_MONEY


def known_daily(raw: RawTables) -> DataFrame:
    return daily_charges(rated_usage(raw.usage, raw.tariffs), raw.customers, tasks_for(raw.usage))


def rolling_usage_90_rows(spark: SparkSession, data_dir: str, rows: int = 90) -> DataFrame:
    """Daily charge with a running total over that usage day and the 89 usage days before it."""
    return rolling_by_rows(known_daily(RawTables(spark, data_dir)), rows).select(
        "customer_id", "usage_date", "daily_charge", "rolling_90d_charge")


def rolling_usage_90_days(spark: SparkSession, data_dir: str, days: int = 90) -> DataFrame:
    """Daily charge with a total over the 90 calendar days ending that day."""
    return rolling_by_days(known_daily(RawTables(spark, data_dir)), days).select(
        "customer_id", "usage_date", "daily_charge", "rolling_90d_charge")


def daily_usage_trend(spark: SparkSession, data_dir: str, period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Per calendar day of the period: records, active subscribers, charge and a 7-day mean."""
    raw = RawTables(spark, data_dir)
    rated = rated_usage(raw.usage.where(in_period("usage_date", period)), raw.tariffs)
    per_day = rated.groupBy("usage_date").agg(F.count(F.lit(1)).alias("records"),
                                              F.count_distinct("customer_id").alias("active_customers"),
                                              F.sum("expected_charge").alias("charge"))
    days = F.broadcast(date_dimension(spark, period).select(F.col("date").alias("usage_date")))
    filled = days.join(per_day, "usage_date", "left").select(
        "usage_date", F.coalesce("records", F.lit(0)).cast("long").alias("records"),
        F.coalesce("active_customers", F.lit(0)).cast("long").alias("active_customers"),
        F.coalesce("charge", F.lit(0)).cast(SUM_MONEY).alias("charge"))
    # One row per calendar day of the period, so this single-partition window is bounded.
    w = Window.orderBy("usage_date").rowsBetween(-6, 0)
    return filled.withColumn("charge_7d_avg", F.avg(F.col("charge").cast("double")).over(w))


def usage_mix_by_event_type_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly usage volume and charge by staged event type and subscriber segment."""
    raw = RawTables(spark, data_dir)
    tasks, by = tasks_for(raw.usage), ["month_start", "event_type", "customer_id"]
    rated = rated_usage(raw.usage, raw.tariffs).select(month_start("usage_date").alias("month_start"), staged("event_type").alias("event_type"),
                                                       "customer_id", "units", "expected_charge")
    per_customer = (rated.repartition(tasks, *by).groupBy(*by)
                    .agg(F.count(F.lit(1)).alias("records"), F.sum("units").alias("units"),
                         F.sum("expected_charge").alias("charge")).repartition(tasks, "customer_id"))
    labels = customer_labels(raw.customers.repartition(tasks, "customer_id")).select("customer_id", "segment")
    labelled = per_customer.join(labels, "customer_id", "left")
    return (labelled.groupBy("month_start", "event_type", "segment")
            .agg(F.sum("records").cast("long").alias("records"), F.sum("units").cast(T.DecimalType(20, 3)).alias("units"),
                 F.sum("charge").cast(SUM_MONEY).alias("charge"), F.count_distinct("customer_id").alias("customers")))


def arpu_by_segment_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average revenue per billed subscriber per month, by staged segment."""
    raw = RawTables(spark, data_dir)
    per_customer = (raw.billing.groupBy(month_start("bill_month").alias("bill_month"), "customer_id")
                    .agg(F.sum("billed_amount").alias("revenue")))
    labelled = per_customer.join(customer_labels(raw.customers).select("customer_id", "segment"), "customer_id", "inner")
    return (labelled.groupBy("bill_month", "segment")
            .agg(F.count_distinct("customer_id").alias("customers"), F.sum("revenue").cast(SUM_MONEY).alias("revenue"))
            .withColumn("arpu", F.col("revenue").cast("double") / F.col("customers").cast("double")))


def weekend_usage_share(spark: SparkSession, data_dir: str, period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Share of rated usage charge falling on Saturdays and Sundays, per segment and month."""
    raw = RawTables(spark, data_dir)
    rated = rated_usage(raw.usage.where(in_period("usage_date", period)), raw.tariffs)
    weekend = F.dayofweek("usage_date").isin(1, 7)
    per_customer = (rated.groupBy(month_start("usage_date").alias("month_start"), "customer_id")
                    .agg(F.sum("expected_charge").alias("charge"),
                         F.sum(F.when(weekend, F.col("expected_charge"))).alias("weekend_charge")))
    labelled = per_customer.join(customer_labels(raw.customers).select("customer_id", "segment"), "customer_id", "inner")
    out = (labelled.groupBy("month_start", "segment")
           .agg(F.sum("charge").cast(SUM_MONEY).alias("charge"),
                F.sum("weekend_charge").cast(SUM_MONEY).alias("weekend_charge")))
    return out.withColumn("weekend_share", F.when(F.col("charge") != 0,
                                                  F.col("weekend_charge").cast("double") / F.col("charge").cast("double")))


def quarterly_revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed revenue per calendar quarter and staged region, split into rental and usage."""
    raw = RawTables(spark, data_dir)
    per_customer = (raw.billing.groupBy(F.year("bill_month").alias("year"), F.quarter("bill_month").alias("quarter"),
                                        "customer_id")
                    .agg(F.sum(F.when(is_code("charge_type", "RENTAL"), F.col("billed_amount"))).alias("rental"),
                         F.sum(F.when(is_code("charge_type", "USAGE"), F.col("billed_amount"))).alias("usage"),
                         F.sum("billed_amount").alias("total")))
    labelled = per_customer.join(customer_labels(raw.customers).select("customer_id", "region"), "customer_id", "left")
    zero = F.lit(0)
    return (labelled.groupBy("year", "quarter", "region")
            .agg(*[F.coalesce(F.sum(c), zero).cast(SUM_MONEY).alias(c) for c in ("rental", "usage", "total")])
            .select(F.col("year").cast("int"), F.col("quarter").cast("int"), "region", "rental", "usage", "total"))


def daily_charge_outliers(spark: SparkSession, data_dir: str, min_days: int = 10, z: float = 3.0) -> DataFrame:
    """Customer-days whose charge is far above that subscriber's own usual daily level."""
    daily = known_daily(RawTables(spark, data_dir))
    charge = F.col("daily_charge").cast("double")
    stats = daily.groupBy("customer_id").agg(F.count("daily_charge").alias("_n"), exact_mean(F.col("daily_charge")).alias("mean_charge"),
                                             F.stddev_samp(charge).alias("sd_charge"))
    joined = daily.join(stats, "customer_id", "inner")
    cond = (F.col("_n") >= min_days) & (F.col("sd_charge") > 0) & (charge > F.col("mean_charge") + z * F.col("sd_charge"))
    return joined.where(cond).select("customer_id", "usage_date", "daily_charge", "mean_charge", "sd_charge",
                                     ((charge - F.col("mean_charge")) / F.col("sd_charge")).alias("z"))


def top_customers_by_revenue(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` subscribers with the highest total billed revenue, with segment and region."""
    raw = RawTables(spark, data_dir)
    revenue = (raw.billing.groupBy("customer_id").agg(F.sum("billed_amount").alias("revenue"))
               .where(F.col("revenue").isNotNull()))
    top = revenue.orderBy(F.col("revenue").desc(), F.col("customer_id").asc()).limit(k)
    labelled = top.join(customer_labels(raw.customers), "customer_id", "left")
    # At most k rows remain, so a single-partition ranking window is bounded.
    w = Window.orderBy(F.col("revenue").desc(), F.col("customer_id").asc())
    return labelled.select(F.row_number().over(w).cast("int").alias("rank"), "customer_id", "segment", "region",
                           F.col("revenue").cast(SUM_MONEY).alias("revenue"))


def approx_active_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per usage month: exact record count and an estimate of distinct subscribers (exact when small)."""
    usage = RawTables(spark, data_dir).usage
    out = approx_distinct_by(usage, month_start("usage_date"), "customer_id", "active_customers")
    return out.select(F.col("_g").alias("month_start"), "records", "active_customers")


def approx_daily_charge_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 5000) -> DataFrame:
    """Median, 90th and 99th percentile of daily usage charge per staged segment."""
    raw = RawTables(spark, data_dir)
    daily = known_daily(raw).where(F.col("daily_charge").isNotNull())
    labelled = daily.join(customer_labels(raw.customers).select("customer_id", "segment"), "customer_id", "left")
    q = F.percentile_approx("daily_charge", [0.5, 0.9, 0.99], accuracy)
    return (labelled.groupBy("segment").agg(F.count(F.lit(1)).alias("days"), q.alias("_q"))
            .select("segment", "days", *[F.col("_q")[i].cast(SUM_MONEY).alias(n) for i, n in enumerate(("p50", "p90", "p99"))]))


def records_by_customer(usage: DataFrame) -> DataFrame:
    """Usage records of each subscriber; counted in every task first, so a heavy account costs one row per task."""
    return usage.groupBy("customer_id").agg(F.count(F.lit(1)).alias("estimated_records"))


def approx_top_usage_customers(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Subscribers producing the most usage records; the counts are exact."""
    return (records_by_customer(RawTables(spark, data_dir).usage)
            .orderBy(F.col("estimated_records").desc(), F.col("customer_id").asc()).limit(top))


def fleet_usage_profile(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Daily usage of accounts holding at least ``min_share`` of all usage records (machine-to-machine
    fleets and other heavy accounts), with their share of each day's records.
    """
    raw = RawTables(spark, data_dir)
    usage = raw.usage
    total = usage.count()
    if total == 0:
        return spark.createDataFrame([], "customer_id string, usage_date date, records long, charge decimal(22,2), day_share double")
    # At most 1 / min_share accounts hold that much.
    exact = records_by_customer(usage).where(F.col("estimated_records") >= F.lit(min_share * total)).select("customer_id")
    heavy = F.broadcast(exact)
    rated = rated_usage(usage.join(heavy, "customer_id", "left_semi"), raw.tariffs)
    daily = rated.groupBy("customer_id", "usage_date").agg(F.count(F.lit(1)).alias("records"),
                                                           F.sum("expected_charge").cast(SUM_MONEY).alias("charge"))
    per_day = usage.groupBy("usage_date").agg(F.count(F.lit(1)).alias("_day"))
    return daily.join(per_day, "usage_date").select(
        "customer_id", "usage_date", "records", "charge",
        (F.col("records").cast("double") / F.col("_day").cast("double")).alias("day_share"))
