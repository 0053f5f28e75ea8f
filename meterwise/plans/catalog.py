"""Dimension jobs: plan catalogue, next cheaper plan, subscriber tenure and active months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..functions.calendar import DEFAULT_PERIOD, BillingPeriod
from ..operators import customers as cust
from ..operators import tariffs as tar
from ..sources.raw import RawTables


def plan_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The plan dimension: type, tier, display name, included messages and message rate."""
    return tar.plan_catalog(RawTables(spark, data_dir).tariffs)


def next_cheaper_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each tariff, the dearest plan of the same type with a strictly lower rental."""
    return tar.next_cheaper_plan(RawTables(spark, data_dir).tariffs).drop("plan_key")


def customer_tenure(spark: SparkSession, data_dir: str, period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Each subscriber's tenure in whole months."""
    customers = cust.distinct_customers(RawTables(spark, data_dir).customers)
    return cust.with_tenure(customers, period).select(
        "customer_key", "customer_id", "signup_date", "churn_flag", "churn_date", "tenure_months")


def active_customer_months(spark: SparkSession, data_dir: str, period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Each subscriber expanded into the calendar months they were active within the period."""
    customers = cust.distinct_customers(RawTables(spark, data_dir).customers)
    return cust.active_customer_months(customers, period)
