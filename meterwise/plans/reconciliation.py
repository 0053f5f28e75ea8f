"""Usage-versus-billing reconciliation.

For each customer-month with usage, the expected amount (rated usage) is compared with
the amount billed on USAGE lines. A month without a usage bill counts as billed 0.00, so
an unbilled month shows up as leakage instead of disappearing. Months are classified,
first match wins:

* repeated fingerprints on the bill and a positive gap → ``OVER_BILLING_DUPLICATE``
* gap below −tolerance → ``UNBILLED_USAGE_LEAKAGE``
* |gap| within tolerance → ``CLEAN``
* anything else, a null gap included → ``RATING_VARIANCE``

Both sides are aggregated to customer-month before the join, so the hot fleet account
contributes one row per month, and the join is a plain equi-join on (customer_id, m).
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.calendar import DEFAULT_PERIOD, BillingPeriod, add_months, month_start
from ..functions.labels import is_code
from ..functions.rules import first_match
from ..operators.usage import monthly_expected, rated_usage
from ..sources.raw import RawTables
from ..sources.storage import job_dir, publish_table
from ..sources.versions import VersionedTables, read_months

DEFAULT_TOLERANCE = Decimal("5.00")
SUM_MONEY = T.DecimalType(22, 2)
CATEGORIES = ("OVER_BILLING_DUPLICATE", "UNBILLED_USAGE_LEAKAGE", "CLEAN", "RATING_VARIANCE")
RECON_COLUMNS = ["customer_id", "m", "expected_amt", "billed_amt", "gap", "dup_lines", "leakage_category"]


def billed_usage_by_month(billing: DataFrame, charge_type: str | None = "USAGE") -> DataFrame:
    """Bill lines of ``charge_type`` (all lines when None) per customer-month: amount billed and
    lines beyond the distinct fingerprints."""
    lines = billing.where(is_code("charge_type", charge_type)) if charge_type else billing
    return (lines.groupBy("customer_id", month_start("bill_month").alias("m"))
            .agg(F.sum("billed_amount").alias("billed_amt"), F.count(F.lit(1)).alias("_lines"),
                 (F.count(F.lit(1)) - F.count_distinct("bill_line_hash")).alias("dup_lines")))


def classify(gap: str = "gap", dup_lines: str = "dup_lines", tolerance: Decimal = DEFAULT_TOLERANCE):
    tol = F.lit(Decimal(tolerance))
    g = F.col(gap)
    return first_match([
        ((F.col(dup_lines) > 0) & (g > 0), "OVER_BILLING_DUPLICATE"),
        (g < -tol, "UNBILLED_USAGE_LEAKAGE"),
        (F.abs(g) <= tol, "CLEAN"),
    ], "RATING_VARIANCE")


def reconcile(rated: DataFrame, billing: DataFrame, tolerance: Decimal = DEFAULT_TOLERANCE,
              charge_type: str | None = "USAGE", missing_as_zero: bool = True, how: str = "left") -> DataFrame:
    """Classified customer-months: expected, billed, gap and duplicate lines.

    ``charge_type=None`` compares usage with every bill line, ``missing_as_zero=False``
    leaves a month without bill lines with a null billed amount (so it reads as rating
    variance), and ``how="full"`` also keeps billed months that had no usage.
    """
    return reconcile_expected(monthly_expected(rated), billing, tolerance, charge_type, missing_as_zero, how)


def reconcile_expected(expected: DataFrame, billing: DataFrame, tolerance: Decimal = DEFAULT_TOLERANCE,
                       charge_type: str | None = "USAGE", missing_as_zero: bool = True, how: str = "left") -> DataFrame:
    """``reconcile`` on an expected amount already summed per customer-month (customer_id, m, expected_amt)."""
    billed = billed_usage_by_month(billing, charge_type)
    joined = expected.join(billed, ["customer_id", "m"], how)
    # A month without any such line counts as billed 0.00; lines whose amounts are all null keep a null sum.
    no_lines = F.col("_lines").isNull()
    billed_amt = (F.when(no_lines, F.lit(Decimal("0.00"))).otherwise(F.col("billed_amt")) if missing_as_zero
                  else F.col("billed_amt"))
    out = (joined
           .withColumn("billed_amt", billed_amt.cast(SUM_MONEY))
           .withColumn("expected_amt", F.col("expected_amt").cast(SUM_MONEY))
           .withColumn("dup_lines", F.coalesce(F.col("dup_lines"), F.lit(0)).cast("long"))
           .withColumn("gap", (F.col("billed_amt") - F.col("expected_amt")).cast(T.DecimalType(23, 2))))
    return out.withColumn("leakage_category", classify(tolerance=tolerance)).select(*RECON_COLUMNS)


def reconciliation_frame(spark: SparkSession, data_dir: str, tolerance: Decimal = DEFAULT_TOLERANCE) -> DataFrame:
    raw = RawTables(spark, data_dir)
    return reconcile(rated_usage(raw.usage, raw.tariffs), raw.billing, tolerance)


def revenue_reconciliation(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           tolerance: Decimal = DEFAULT_TOLERANCE) -> DataFrame:
    """Reconcile every customer-month with usage and publish it partitioned by month."""
    recon = reconciliation_frame(spark, data_dir, tolerance)
    return publish_table(recon, job_dir(spark, "revenue_reconciliation", out_dir), partition_by=["m"])


def reconcile_month(spark: SparkSession, data_dir: str, month: dt.date, store: VersionedTables,
                    tolerance: Decimal = DEFAULT_TOLERANCE, rated_path: str | None = None) -> None:
    """Recompute one month on the whole input and publish only that month in ``store``.

    Both inputs are filtered to the month before aggregating; the filters reach the
    Parquet scans. With ``rated_path`` (the rated usage table, partitioned by usage month)
    the usage side reads only that month's partition instead of filtering raw usage.
    """
    raw = RawTables(spark, data_dir)
    lo, hi = F.lit(month), F.lit(add_months(month, 1))
    billing = raw.billing.where((F.col("bill_month") >= lo) & (F.col("bill_month") < hi))
    if rated_path:
        rated = spark.read.parquet(rated_path).where(F.col("usage_month") == lo)
    else:
        usage = raw.usage.where((F.col("usage_date") >= lo) & (F.col("usage_date") < hi))
        rated = rated_usage(usage, raw.tariffs)
    recon = reconcile(rated, billing, tolerance)
    run = store.new_run()
    recon.write.parquet(f"{run}/reconciliation")
    store.publish(run, [month.isoformat()])


def reconciliation_month_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                months: list[dt.date] | None = None,
                                tolerance: Decimal = DEFAULT_TOLERANCE,
                                period: BillingPeriod = DEFAULT_PERIOD, parallel_months: int = 6,
                                rated_path: str | None = None) -> DataFrame:
    """Run the monthly replacement for each month of the period and return the target table."""
    store = VersionedTables(spark, job_dir(spark, "reconciliation_month_upsert", out_dir, data_dir))
    months = months or [add_months(period.start, i) for i in range(period.months)]
    # Each month is published by itself, so different months run as concurrent Spark jobs.
    # Repeated runs of one month go to later waves, so the later one counts.
    waves: list[list[dt.date]] = []
    seen: dict[dt.date, int] = {}
    for month in months:
        wave = seen.get(month, 0)
        seen[month] = wave + 1
        if wave == len(waves):
            waves.append([])
        waves[wave].append(month)
    for wave_months in waves:
        with ThreadPoolExecutor(max_workers=min(parallel_months, len(wave_months))) as pool:
            list(pool.map(lambda month: reconcile_month(spark, data_dir, month, store, tolerance, rated_path),
                          wave_months))
    return read_months(store, "reconciliation", reconciliation_frame(spark, data_dir, tolerance), "m")
