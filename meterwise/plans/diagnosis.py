"""Causes behind findings: the tariff applied by mistake, and the bill lines that a date join would multiply."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.calendar import DEFAULT_PERIOD, BillingPeriod
from ..operators.calendar import date_dimension
from ..operators.joins import SMALL_TABLE_ROWS, broadcast_if_small
from ..operators.tariffs import plan_catalog, tariff_lookup
from ..sources.raw import RawTables
from .assurance import one_line_per_bill
from .reconciliation import DEFAULT_TOLERANCE, SUM_MONEY, reconciliation_frame

#: Amounts in cents times rate sums in ten-thousandths.
UNITS = T.DecimalType(38, 0)
DATE_KEYS = ("month_start", "date")


def rate_sums(tariffs: DataFrame) -> DataFrame:
    """The sum of each tariff's three usage rates in ten-thousandths, a missing rate counting as 0."""
    rates = [F.coalesce(c, F.lit(0)) for c in ("per_min_rate", "per_gb_rate", "per_sms_rate")]
    return plan_catalog(tariff_lookup(tariffs)).select("plan_key", "plan_id", ((rates[0] + rates[1] + rates[2]) * 10_000).cast("long").alias("rates"))


def half_even_ratio(over: Column, under: Column) -> Column:
    """``over`` / ``under`` rounded half-even to a whole number, exactly; ``under`` is above 0."""
    size = F.abs(over)
    whole = F.floor(size / under)
    # The quotient itself is rounded to a few decimals, so the remainder tells whether its whole part is 1 too high.
    low = whole - F.when(size < whole * under, 1).otherwise(0)
    rest = 2 * (size - low * under)
    return F.signum(over).cast("int") * (low + F.when((rest > under) | ((rest == under) & (low % 2 == 1)), 1).otherwise(0))


def diagnose_rating_errors(recon: DataFrame, customers: DataFrame, tariffs: DataFrame,
                           tolerance: Decimal = DEFAULT_TOLERANCE) -> DataFrame:
    """For each wrongly rated customer-month the tariff whose rates, in place of the subscriber's own, explain the bill best.

    The catalogue's rate sums travel with each row as one sorted list, so no row is multiplied by the number of tariffs. Distances
    are compared as whole numbers, so ties are exact and go to the lowest plan_key.
    """
    wrong = recon.where((F.abs("gap") > F.lit(tolerance)) & (F.col("dup_lines") == 0) & (F.col("billed_amt") > 0))
    sums = rate_sums(tariffs)
    plan = F.min(F.struct("customer_key", "base_plan_id"))["base_plan_id"]
    base = customers.where("customer_id is not null").groupBy("customer_id").agg(plan.alias("base_plan_id"))
    own = broadcast_if_small(sums.where("rates > 0").select(F.col("plan_id").alias("base_plan_id"), F.col("rates").alias("_own")))
    catalogue = F.broadcast(sums.limit(SMALL_TABLE_ROWS).agg(F.array_sort(F.collect_list(F.struct("plan_key", "plan_id", "rates"))).alias("_tariffs")))
    months = wrong.join(base, "customer_id").join(own, "base_plan_id").crossJoin(catalogue)
    expected, billed = ((F.col(c) * 100).cast(UNITS) for c in ("expected_amt", "billed_amt"))
    others = F.filter("_tariffs", lambda t: t["rates"] != F.col("_own"))
    ranked = F.transform(others, lambda t: F.struct(F.abs(expected * t["rates"] - billed * F.col("_own")).cast(UNITS).alias("off"),
                                                    t["plan_key"].alias("plan_key"), t["plan_id"].alias("plan_id"), t["rates"].alias("rates")))
    explained = (half_even_ratio((expected * F.col("_best.rates")).cast(UNITS), F.col("_own")) * F.lit(Decimal("0.01"))).cast(SUM_MONEY)
    return (months.withColumn("_best", F.array_min(ranked)).where("_best is not null").withColumn("explained_amt", explained)
            .select("customer_id", "m", "base_plan_id", "expected_amt", "billed_amt", F.col("_best.plan_id").alias("likely_plan_id"),
                    "explained_amt", (F.col("billed_amt") - F.col("explained_amt")).cast(T.DecimalType(23, 2)).alias("unexplained_amt")))


def rating_error_diagnosis(spark: SparkSession, data_dir: str, tolerance: Decimal = DEFAULT_TOLERANCE) -> DataFrame:
    """Name the tariff that was probably applied by mistake in each wrongly rated customer-month."""
    raw = RawTables(spark, data_dir)
    return diagnose_rating_errors(reconciliation_frame(spark, data_dir, tolerance), raw.customers, raw.tariffs, tolerance)


def billing_date_fanout(spark: SparkSession, data_dir: str, date_key: str = "month_start",
                        period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """The bill lines whose month equals ``date_key`` on several calendar days, with the number of those days.

    Joining bills to the calendar on such a key would repeat each of these lines that often. ``date`` is unique and lists none.
    """
    if date_key not in DATE_KEYS:
        raise ValueError(f"date_key must be one of {', '.join(DATE_KEYS)}")
    days = date_dimension(spark, period).groupBy(F.col(date_key).alias("bill_month")).agg(F.count(F.lit(1)).alias("date_matches"))
    lines = RawTables(spark, data_dir).billing.select("bill_id", "bill_month")
    return (one_line_per_bill(lines.join(F.broadcast(days.where("date_matches > 1")), "bill_month"))  # at most one row for each day
            .select("bill_id", "bill_month", "date_matches"))
