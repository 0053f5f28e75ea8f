"""The date dimension, generated in Spark from the period bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import DEFAULT_PERIOD, BillingPeriod


def date_dimension(spark: SparkSession, period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """One row per day: key yyyymmdd, year, month, quarter, short month name, weekday
    (Monday = 0), weekend flag and month start."""
    last = period.last_day
    days = spark.range(1).select(F.explode(F.sequence(F.lit(period.start), F.lit(last))).alias("date"))
    return days.select(
        F.date_format("date", "yyyyMMdd").cast("long").alias("date_key"),
        "date",
        F.year("date").cast("long").alias("year"),
        F.month("date").cast("long").alias("month"),
        F.quarter("date").cast("long").alias("quarter"),
        F.date_format("date", "MMM").alias("month_name"),
        F.weekday("date").cast("long").alias("day_of_week"),
        (F.weekday("date") >= 5).alias("is_weekend"),
        F.trunc("date", "month").alias("month_start"),
    )


def period_days(period: BillingPeriod = DEFAULT_PERIOD) -> int:
    return (period.last_day - period.start).days + 1


__all__ = ["date_dimension", "period_days"]
