"""Subscriber operators: distinct subscribers, tenure and active months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import DEFAULT_PERIOD, BillingPeriod, month_index, month_start


def distinct_customers(customers: DataFrame) -> DataFrame:
    """Collapse exact copies of subscriber rows."""
    return customers.distinct()


def tenure_expr(period: BillingPeriod = DEFAULT_PERIOD) -> Column:
    """Whole months from the signup month to the churn month, or to the exclusive period end.

    Null when the signup date is missing, or when a churner has no churn date. A churn
    date on an active subscriber is ignored.
    """
    churned = F.col("churn_flag") == F.lit(True)
    end = F.when(churned, month_index("churn_date")).otherwise(
        F.lit(period.end_exclusive.year * 12 + period.end_exclusive.month))
    return (end - month_index("signup_date")).cast("long")


def with_tenure(customers: DataFrame, period: BillingPeriod = DEFAULT_PERIOD, col: str = "tenure_months") -> DataFrame:
    return customers.withColumn(col, tenure_expr(period))


def active_bounds(period: BillingPeriod = DEFAULT_PERIOD) -> tuple[Column, Column]:
    """First and last active month of a subscriber, both clamped to the period."""
    lo = F.greatest(month_start("signup_date"), F.lit(period.start))
    churn_end = F.least(month_start("churn_date"), F.lit(period.last_month))
    hi = F.when((F.col("churn_flag") == F.lit(True)) & F.col("churn_date").isNotNull(), churn_end).otherwise(
        F.lit(period.last_month))
    return lo, hi


def active_customer_months(customers: DataFrame, period: BillingPeriod = DEFAULT_PERIOD,
                           keep: tuple[str, ...] = ("base_plan_id", "segment")) -> DataFrame:
    """One row per subscriber and calendar month active, signup month to churn month inclusive.

    The months are generated per subscriber with ``sequence``; there is no cross join with
    a calendar. Ranges are filtered first so an empty range never reaches ``sequence``.
    """
    lo, hi = active_bounds(period)
    ranged = (customers.where(F.col("signup_date").isNotNull())
              .select("customer_id", *keep, lo.alias("_lo"), hi.alias("_hi"))
              .where(F.col("_lo") <= F.col("_hi")))
    return ranged.select("customer_id", F.explode(F.sequence("_lo", "_hi", F.expr("interval 1 month"))).alias("month_start"),
                         *keep)
