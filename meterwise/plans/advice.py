"""Plan advice: what each subscriber's actual usage would have cost on other plans."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.calendar import month_start
from ..functions.labels import code
from ..operators.customers import distinct_customers
from ..operators.joins import broadcast_if_small, lookup_join
from ..operators.tariffs import message_rate, tariff_lookup
from ..sources.raw import RawTables
from ..sources.schemas import MONEY
from .reconciliation import SUM_MONEY


def comparable_plans(tariffs: DataFrame) -> DataFrame:
    """Each plan (``current_plan_id``) with every plan of its type and region, itself included."""
    part = lambda n: F.split_part("plan_id", F.lit("_"), F.lit(n))
    plans = tariff_lookup(tariffs).select(
        "plan_key", "plan_id", "monthly_rental", "per_min_rate", "per_gb_rate", part(1).alias("_type"),
        F.regexp_extract("plan_id", "(?s)^[^_]*_[^_]*_(.*)$", 1).alias("_region"))
    return plans.select(F.col("plan_id").alias("current_plan_id"), "_type", "_region").join(plans, ["_type", "_region"]).drop("_type", "_region")


def cheapest_plans(usage: DataFrame, customers: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Per active subscriber with usage: cost on the base plan and on the cheapest comparable one.

    Every month with usage costs the plan's rental and, if above 0, its rated usage; missing amounts count as 0. Records are rated
    on each comparable plan, a handful, and summed per month before they are shuffled. Ties keep the base plan, then go to
    the lowest plan_key.
    """
    options = broadcast_if_small(comparable_plans(tariffs))
    active = (distinct_customers(customers).where("churn_flag = false and customer_id is not null")
              .select("customer_id", F.col("base_plan_id").alias("current_plan_id")).distinct())
    kind = code("event_type")
    rate = F.when(kind == "VOICE", F.col("per_min_rate")).when(kind == "DATA", F.col("per_gb_rate")).otherwise(message_rate(F.col("per_min_rate")))
    records = lookup_join(usage.select("customer_id", "usage_date", "event_type", "units"), active, "customer_id", "inner")
    months = (records.join(options, "current_plan_id")
              .groupBy("customer_id", "current_plan_id", "plan_id", "plan_key", "monthly_rental", month_start("usage_date").alias("m"))
              .agg(F.sum(F.bround(F.col("units") * rate, 2).cast(MONEY)).alias("_usage")))
    zero = F.lit(Decimal("0.00"))
    cost = F.sum(F.coalesce("monthly_rental", zero) + F.greatest(F.coalesce("_usage", zero), zero)).cast(SUM_MONEY)
    other = F.col("plan_id") != F.col("current_plan_id")
    return (months.groupBy("customer_id", "current_plan_id", "plan_id", "plan_key").agg(cost.alias("cost"))
            .groupBy("customer_id", "current_plan_id")
            .agg(F.max(F.when(~other, F.col("cost"))).alias("current_cost"), F.min(F.struct("cost", other.alias("other"), "plan_key", "plan_id")).alias("_best"))
            .select("customer_id", "current_plan_id", "current_cost", F.col("_best.plan_id").alias("best_plan_id"), F.col("_best.cost").alias("best_cost"),
                    (F.col("current_cost") - F.col("_best.cost")).cast(T.DecimalType(23, 2)).alias("saving")))


def plan_optimization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the plan on which each active subscriber's actual usage would have cost least."""
    raw = RawTables(spark, data_dir)
    return cheapest_plans(raw.usage, raw.customers, raw.tariffs)
