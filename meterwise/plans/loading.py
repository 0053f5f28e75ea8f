"""Loading, profiling and the star schema.

``raw_load`` binds each raw file to its declared schema and writes typed raw tables.
``star_schema_build`` stages labels, publishes the plan, date and customer dimensions,
the usage and billing facts with their dimension keys, daily usage and a QA copy of the
fault ledger. ``load_validation_report`` checks what was loaded.

Dimension joins: plan and date are bounded (catalogue, calendar) and broadcast; the
customer dimension grows with the business, so usage joins it through a hot-key split
and billing through a shuffle join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.calendar import DEFAULT_PERIOD, BillingPeriod, month_start
from ..functions.labels import staged
from ..operators.calendar import date_dimension
from ..operators.customers import distinct_customers, with_tenure
from ..operators.joins import broadcast_if_small, lookup_join
from ..operators.tariffs import plan_catalog
from ..operators.usage import rated_usage
from ..sources.raw import RawTables, read_raw
from ..sources.schemas import RAW_TABLES
from ..sources.storage import job_dir, publish_table


class LoadValidationError(RuntimeError):
    """Raised when a load validation check fails."""


def load_raw_tables(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, DataFrame]:
    """Write or replace one typed raw table per file; return them."""
    return {t: publish_table(read_raw(spark, data_dir, t), f"{out_dir}/{t}") for t in RAW_TABLES}


def raw_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the five raw files into typed raw tables and report each table's row count."""
    tables = load_raw_tables(spark, data_dir, job_dir(spark, "raw_load", out_dir))
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(t).alias("table_name"), "row_count")
              for t, df in tables.items()]
    return reduce(DataFrame.unionByName, counts)


PADDED = r"\A[ \t\u00a0]|[ \t\u00a0]\z"


def profile_table(df: DataFrame, table: str) -> DataFrame:
    """Rows, nulls, exact distinct values and padded strings for every column, in one pass."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in df.schema.fields:
        c = F.col(f.name)
        aggs.append(F.count(F.when(c.isNull(), 1)).alias(f"n_{f.name}"))
        aggs.append(F.count_distinct(c).alias(f"d_{f.name}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count(F.when(c.rlike(PADDED), 1)).alias(f"p_{f.name}"))
    stats = df.agg(*aggs)
    rows = []
    for f in df.schema.fields:
        padded = F.col(f"p_{f.name}") if isinstance(f.dataType, T.StringType) else F.lit(None).cast("long")
        rows.append(F.struct(F.lit(table).alias("table_name"), F.lit(f.name).alias("column_name"),
                             F.col("_rows").alias("row_count"), F.col(f"n_{f.name}").alias("null_count"),
                             F.col(f"d_{f.name}").alias("distinct_count"), padded.alias("padded_count")))
    return stats.select(F.explode(F.array(*rows)).alias("p")).select("p.*")


def data_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the raw tables."""
    raw = RawTables(spark, data_dir)
    return reduce(DataFrame.unionByName, [profile_table(raw.table(t), t) for t in RAW_TABLES])


# --- star schema -----------------------------------------------------------------------------------------

def stage_customers(customers: DataFrame, period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    staged_rows = distinct_customers(customers).withColumn("region", staged("region")).withColumn("segment", staged("segment"))
    return with_tenure(staged_rows, period).select(
        "customer_key", "customer_id", "region", "segment", "signup_date", "base_plan_id", "tenure_months",
        "churn_flag", "churn_date", "complaint_count")


class StarSchema:
    """The staged dimensions and the keyed facts, built lazily from the raw tables."""

    def __init__(self, spark: SparkSession, data_dir: str, period: BillingPeriod = DEFAULT_PERIOD):
        self.raw = RawTables(spark, data_dir)
        self.period = period
        self.dim_plan = plan_catalog(self.raw.tariffs)
        self.dim_date = date_dimension(spark, period)
        self.dim_customer = stage_customers(self.raw.customers, period)

    def fact_usage(self) -> DataFrame:
        rated = rated_usage(self.raw.usage, self.raw.tariffs)
        plans = broadcast_if_small(self.dim_plan.select("plan_id", "plan_key"))
        dates = F.broadcast(self.dim_date.select(F.col("date").alias("usage_date"), "date_key"))
        keyed = lookup_join(rated, self.dim_customer.select("customer_id", "customer_key"), "customer_id", "inner")
        keyed = keyed.join(plans, "plan_id", "inner").join(dates, "usage_date", "inner")
        return keyed.select("usage_id", "customer_key", "plan_key", "date_key", "customer_id", "usage_date",
                            staged("event_type").alias("event_type"), "units", "expected_charge")

    def fact_billing(self) -> DataFrame:
        plans = broadcast_if_small(self.dim_plan.select("plan_id", "plan_key"))
        dates = F.broadcast(self.dim_date.select(F.col("date").alias("bill_month"), F.col("date_key").alias("bill_month_key")))
        keyed = (self.raw.billing.join(self.dim_customer.select("customer_id", "customer_key"), "customer_id", "inner")
                 .join(plans, "plan_id", "inner").join(dates, "bill_month", "inner"))
        return keyed.select("bill_id", "customer_key", "plan_key", "bill_month_key", "customer_id", "bill_month",
                            staged("charge_type").alias("charge_type"), "billed_amount", "bill_line_hash")

    def usage_daily(self) -> DataFrame:
        """Charge per known customer and day; reads staging, so plan and date orphans count."""
        rated = rated_usage(self.raw.usage, self.raw.tariffs)
        daily = rated.groupBy("customer_id", "usage_date").agg(F.sum("expected_charge").alias("daily_charge"))
        return (daily.join(self.dim_customer.select("customer_id", "customer_key"), "customer_id", "inner")
                .select("customer_key", "customer_id", "usage_date", "daily_charge"))


def publish_star(star: StarSchema, folder: str) -> dict[str, DataFrame]:
    """Write every table of the star schema, and how many rows each was given while it was written."""
    by_month = {"fact_billing": "bill_month", "fact_usage_daily": "usage_date", "fact_usage": "usage_date"}
    frames = {"dim_plan": star.dim_plan, "dim_date": star.dim_date, "dim_customer": star.dim_customer, "fact_billing": star.fact_billing(),
              "fact_usage_daily": star.usage_daily(), "qa_anomaly_ledger": star.raw.ledger, "fact_usage": star.fact_usage()}
    tables, counts = {}, []
    for name, df in frames.items():
        if name in by_month:
            df = df.withColumn("month", month_start(by_month[name]))
        seen = Observation()
        counted = df.observe(seen, F.count(F.lit(1)).alias("written"))
        tables[name] = publish_table(counted, f"{folder}/{name}", ["month"] if name in by_month else None)
        counts.append((name, seen.get["written"]))
    publish_table(star.raw.spark.createDataFrame(counts, "table_name string, written long"), f"{folder}/load_counts")
    return tables


def star_schema_build(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Publish the star schema; return the usage fact."""
    tables = publish_star(StarSchema(spark, data_dir, period), job_dir(spark, "star_schema_build", out_dir))
    return tables["fact_usage"].drop("month")


# --- load validation ---------------------------------------------------------------------------------------

def validation_checks(raw: RawTables, folder: str) -> DataFrame:
    """One row per check of the raw tables and the star schema as it lies in ``folder``.

    Rows that a table has lost since it was written, or has too many, count as differences between the layers.
    """
    spark = raw.spark
    counts = spark.read.parquet(f"{folder}/load_counts")
    marts = {r.table_name: spark.read.parquet(f"{folder}/{r.table_name}") for r in counts.collect()}
    written = reduce(DataFrame.union, [df.agg(F.count(F.lit(1)).alias("found")).select(F.lit(n).alias("table_name"), "found")
                                       for n, df in marts.items()])
    lost = written.join(counts, "table_name").agg(F.sum(F.abs(F.col("found") - F.col("written"))).alias("lost"))
    usage_rows = raw.usage.agg(F.count(F.lit(1)).alias("ru"))
    billing_rows = raw.billing.agg(F.count(F.lit(1)).alias("rb"))
    mart_usage = marts["fact_usage"].agg(F.count(F.lit(1)).alias("mu"))
    mart_billing = marts["fact_billing"].agg(F.count(F.lit(1)).alias("mb"))
    cust_ids = marts["dim_customer"].select("customer_id").distinct().withColumn("_kc", F.lit(1))
    plan_ids = broadcast_if_small(marts["dim_plan"].select("plan_id").distinct().withColumn("_kp", F.lit(1)))
    orphans = (lookup_join(raw.usage.select("customer_id", "plan_id"), cust_ids, "customer_id", "left")
               .join(plan_ids, "plan_id", "left")
               .agg(F.count(F.when(F.col("_kc").isNull() | F.col("_kp").isNull(), 1)).alias("orphans")))

    def dup(df: DataFrame, key: str) -> DataFrame:
        return df.agg((F.count(F.lit(1)) - F.count_distinct(key)).alias("d"))

    dups = (dup(marts["dim_customer"], "customer_key").crossJoin(dup(marts["dim_plan"], "plan_key").withColumnRenamed("d", "d2"))
            .crossJoin(dup(marts["dim_date"], "date_key").withColumnRenamed("d", "d3"))
            .select((F.col("d") + F.col("d2") + F.col("d3")).alias("dim_dups")))
    grain = marts["dim_date"].agg((F.count(F.lit(1)) - F.count_distinct("date")).alias("grain"))
    date_counts = F.broadcast(marts["dim_date"].groupBy(F.col("date").alias("bill_month")).agg(F.count(F.lit(1)).alias("_m")))
    fanout = (raw.billing.join(date_counts, "bill_month", "inner")
              .agg(F.count(F.when(F.col("_m") > 1, 1)).alias("fanout")))
    misaligned = raw.billing.agg(F.count(F.when(F.col("bill_month") != month_start("bill_month"), 1)).alias("mis"))
    usage_months = raw.usage.select("customer_id", month_start("usage_date").alias("m")).distinct()
    bill_months = (raw.billing.where(staged("charge_type") == "Usage")
                   .select("customer_id", month_start("bill_month").alias("m")).distinct())
    overlap = usage_months.join(bill_months, ["customer_id", "m"], "left_semi").agg(F.count(F.lit(1)).alias("overlap"))
    one = reduce(DataFrame.crossJoin, [usage_rows, billing_rows, mart_usage, mart_billing, orphans, dups, grain,
                                       fanout, misaligned, overlap, lost])
    checks = [
        ("layer_counts", F.abs(F.col("ru") - F.col("mu")) + F.abs(F.col("rb") - F.col("mb")) + F.col("lost")),
        ("orphan_usage", F.col("orphans")),
        ("dim_duplicates", F.col("dim_dups")),
        ("date_grain", F.col("grain")),
        ("fanout", F.col("fanout")),
        ("misaligned_months", F.col("mis")),
        ("overlap", F.col("overlap")),
    ]
    rows = [F.struct(F.lit(n).alias("check_name"), e.cast("long").alias("value"),
                     (F.lit(True) if n == "overlap" else (e == 0)).alias("passed")) for n, e in checks]
    return one.select(F.explode(F.array(*rows)).alias("c")).select("c.*")


def load_validation_report(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           period: BillingPeriod = DEFAULT_PERIOD, marts_dir: str | None = None) -> DataFrame:
    """Check the star schema in ``marts_dir``, or one loaded for the purpose, and publish one row per check."""
    folder = job_dir(spark, "load_validation_report", out_dir)
    if marts_dir is None:
        marts_dir = f"{folder}/marts"
        publish_star(StarSchema(spark, data_dir, period), marts_dir)
    return publish_table(validation_checks(RawTables(spark, data_dir), marts_dir), f"{folder}/report")


def enforce_load_validation(report: DataFrame) -> DataFrame:
    """Raise when any check other than overlap failed; otherwise return the report."""
    failed = [r[0] for r in report.where(~F.col("passed")).select("check_name").collect()]
    if failed:
        raise LoadValidationError(f"load validation failed: {', '.join(sorted(failed))}")
    return report


__all__ = ["raw_load", "data_quality_profile", "star_schema_build", "load_validation_report",
           "enforce_load_validation"]
