"""Usage beyond what a subscriber's plan includes, and whether bills charge that or all usage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.calendar import month_start
from ..functions.labels import code
from ..operators.customers import distinct_customers
from ..operators.tariffs import plan_catalog, tariff_lookup
from ..sources.raw import RawTables
from .reconciliation import SUM_MONEY, reconciliation_frame

UNITS = T.DecimalType(20, 3)
#: A bill fits an amount that it misses by no more than this.
BASIS_TOLERANCE = 5


def allowance_overage(usage: DataFrame, customers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per customer-month: units beyond the base plan's allowances and their charge.

    Usage is summed per customer-month before it meets the subscribers, so a heavy account costs one row per
    month. Missing units, allowances and rates count as 0; unused allowance isn't carried over.
    """
    kind = code("event_type")
    total = lambda of: F.sum(F.when(of, F.col("units")).otherwise(F.lit(0))).cast(UNITS)
    voice, data = F.coalesce(kind == "VOICE", F.lit(False)), F.coalesce(kind == "DATA", F.lit(False))
    monthly = usage.groupBy("customer_id", month_start("usage_date").alias("m")).agg(
        F.coalesce(total(voice), F.lit(0)).alias("minutes"), F.coalesce(total(data), F.lit(0)).alias("gb"),
        F.coalesce(total(~voice & ~data), F.lit(0)).alias("messages"))
    plans = customers.select("customer_id", F.col("base_plan_id").alias("plan_id")).distinct().join(catalog, "plan_id")
    over = lambda used, included: F.greatest(F.lit(0).cast(UNITS), F.col(used) - F.coalesce(included, F.lit(0))).cast(UNITS)
    price = lambda units, rate: F.bround(F.col(units) * F.coalesce(rate, F.lit(0)), 2)
    return (monthly.join(plans, "customer_id")
            .withColumn("minutes_over", over("minutes", "incl_minutes"))
            .withColumn("gb_over", over("gb", "incl_gb"))
            .withColumn("messages_over", over("messages", "incl_sms"))
            .withColumn("overage_charge", (price("minutes_over", "per_min_rate") + price("gb_over", "per_gb_rate")
                                           + price("messages_over", "per_sms_rate")).cast(SUM_MONEY))
            .select("customer_id", "m", "plan_id", "minutes_over", "gb_over", "messages_over", "overage_charge"))


def charge_basis() -> Column:
    """Which of the two amounts the bill fits: OVERAGE, FULL, EITHER or NEITHER."""
    fits = lambda amount: F.coalesce(F.abs(F.col("billed_amt") - F.col(amount)) <= BASIS_TOLERANCE, F.lit(False))
    return (F.when(fits("overage_charge") & fits("expected_amt"), "EITHER").when(fits("overage_charge"), "OVERAGE")
            .when(fits("expected_amt"), "FULL").otherwise("NEITHER"))


def usage_allowance_overage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price usage beyond the plan's allowances and tell whether bills charge only that or all usage."""
    raw = RawTables(spark, data_dir)
    over = allowance_overage(raw.usage, distinct_customers(raw.customers), plan_catalog(tariff_lookup(raw.tariffs)))
    amounts = reconciliation_frame(spark, data_dir).select(
        F.col("customer_id").alias("_customer"), F.col("m").alias("_m"), "expected_amt", "billed_amt")
    return (over.join(amounts, (F.col("customer_id") == F.col("_customer")) & F.col("m").eqNullSafe(F.col("_m")), "left")
            .withColumn("charge_basis", charge_basis()).drop("_customer", "_m"))
