"""Usage roll-ups shared by reconciliation, trends and churn features.

Every roll-up aggregates before it joins, so that a hot subscriber's millions of records
don't meet in one task: they are summed on each map task, or dealt out by day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.calendar import month_start
from .joins import tasks_for
from .tariffs import rate_usage

ROLL_MONEY = T.DecimalType(32, 2)


def rated_usage(usage: DataFrame, tariffs: DataFrame) -> DataFrame:
    return rate_usage(usage, tariffs)


def monthly_expected(rated: DataFrame, month_col: str = "m") -> DataFrame:
    """Expected charge per customer and usage month; every record counts, nulls ignored."""
    return (rated.groupBy("customer_id", month_start("usage_date").alias(month_col))
            .agg(F.sum("expected_charge").alias("expected_amt")))


def daily_charges(rated: DataFrame, customers: DataFrame | None = None, tasks: int | None = None) -> DataFrame:
    """Charge per customer and day; with ``customers``, only known subscribers are kept.

    Records are dealt out by customer and day and the days by customer, over ``tasks`` partitions
    (by default as many as the records need), so no task's memory grows with the input. Known ids
    are distinct, so the inner join only filters; Spark would move a semi-join before the
    aggregation, where it meets every record.
    """
    tasks = tasks or tasks_for(rated)
    daily = (rated.select("customer_id", "usage_date", "expected_charge").repartition(tasks, "customer_id", "usage_date")
             .groupBy("customer_id", "usage_date").agg(F.sum("expected_charge").alias("daily_charge"))
             .repartition(tasks, "customer_id"))
    if customers is not None:
        known = customers.select("customer_id").where(F.col("customer_id").isNotNull())
        daily = daily.join(known.repartition(tasks, "customer_id").distinct(), "customer_id")
    return daily


def rolling_by_rows(daily: DataFrame, rows: int = 90, col: str = "rolling_90d_charge") -> DataFrame:
    """Sum of the daily charge over this usage day and the ``rows - 1`` usage days before it."""
    w = Window.partitionBy("customer_id").orderBy("usage_date").rowsBetween(-(rows - 1), 0)
    return daily.withColumn(col, F.sum("daily_charge").over(w).cast(ROLL_MONEY))


def rolling_by_days(daily: DataFrame, days: int = 90, col: str = "rolling_90d_charge") -> DataFrame:
    """Sum of the daily charge over the ``days`` calendar days ending on this day."""
    w = Window.partitionBy("customer_id").orderBy(F.unix_date("usage_date")).rangeBetween(-(days - 1), 0)
    return daily.withColumn(col, F.sum("daily_charge").over(w).cast(ROLL_MONEY))
