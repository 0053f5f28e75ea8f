"""Revenue-assurance detectors over bills, usage and the fault ledger.

Every detector aggregates to customer-month (or customer) before it compares or joins,
so one very active subscriber adds a handful of rows, not millions. Lookups into the
tariff catalogue are bounded broadcasts; subscriber lookups are shuffle joins on
customer_id that reuse the partitioning of the aggregate they follow.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.calendar import DEFAULT_PERIOD, BillingPeriod, in_period, month_start
from ..functions.labels import code, first_upper, is_code, staged
from ..functions.rules import first_match
from ..operators.customers import active_customer_months, distinct_customers
from ..operators.joins import lookup_join
from ..operators.tariffs import rate_usage, tariff_lookup
from ..operators.usage import monthly_expected, rated_usage
from ..sources.raw import RawTables
from ..sources.storage import job_dir, materialize, publish_split, publish_table, read_split
from .reconciliation import DEFAULT_TOLERANCE, SUM_MONEY, reconcile, reconcile_expected

ZERO = Decimal("0.00")


def customer_labels(customers: DataFrame) -> DataFrame:
    """customer_id with staged region and segment, exact copies collapsed."""
    return (distinct_customers(customers)
            .select("customer_id", staged("region").alias("region"), staged("segment").alias("segment")))


def known_customer_ids(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()


def one_line_per_bill(billing: DataFrame) -> DataFrame:
    """Rows sharing a bill_id are copies; keep one (partially aggregated before the shuffle)."""
    return billing.dropDuplicates(["bill_id"])


# --- ledger and detection -------------------------------------------------------------------------

def usage_fault_months(ledger: DataFrame) -> DataFrame:
    """Planted USAGE faults per customer-month and type, with their summed impact."""
    return (ledger.where(code("charge_type") == "USAGE")
            .groupBy("customer_id", month_start("bill_month").alias("m"), "anomaly_type")
            .agg(F.sum("amount_impact").alias("impact")))


def score_detection(classified: DataFrame, ledger: DataFrame) -> DataFrame:
    faults = usage_fault_months(ledger)
    matched = classified.select("customer_id", "m", "leakage_category").join(faults, ["customer_id", "m"], "full")
    return (matched
            .select(F.coalesce("anomaly_type", F.lit("NONE")).alias("anomaly_type"),
                    F.coalesce("leakage_category", F.lit("NOT_CLASSIFIED")).alias("leakage_category"),
                    F.coalesce("impact", F.lit(ZERO)).alias("impact"))
            .groupBy("anomaly_type", "leakage_category")
            .agg(F.count(F.lit(1)).alias("months"), F.sum("impact").cast(SUM_MONEY).alias("impact")))


def detection_scorecard(spark: SparkSession, data_dir: str, tolerance: Decimal = DEFAULT_TOLERANCE) -> DataFrame:
    """How many faulted customer-months, and how much impact, each reconciliation category caught."""
    raw = RawTables(spark, data_dir)
    classified = reconcile(rated_usage(raw.usage, raw.tariffs), raw.billing, tolerance)
    return score_detection(classified, raw.ledger)


def control_test_scorecard(spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 42,
                           tolerance: Decimal = DEFAULT_TOLERANCE) -> DataFrame:
    """Control test end to end: plant faults into a fresh bill run, reconcile the faulted bills,
    and score each category against the planted ledger (what the detectors catch and miss)."""
    from .billing import clean_billing, plant_faults
    raw = RawTables(spark, data_dir)
    # What usage says is owed both makes the bills and checks them.
    expected = materialize(monthly_expected(rated_usage(raw.usage, raw.tariffs)))
    final, ledger = plant_faults(clean_billing(expected, raw.customers, raw.tariffs), raw.customers, raw.tariffs, seed)
    base = job_dir(spark, "control_test_scorecard", out_dir, data_dir)
    final = publish_table(final, f"{base}/fact_billing")
    ledger = publish_table(ledger, f"{base}/anomaly_ledger")
    return score_detection(reconcile_expected(expected, final, tolerance), ledger)


def ledger_impact_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planted-fault impact per month and fault type."""
    ledger = RawTables(spark, data_dir).ledger
    return (ledger.groupBy(month_start("bill_month").alias("bill_month"), "anomaly_type")
            .agg(F.count(F.lit(1)).alias("faults"),
                 F.count_distinct("customer_id").alias("customers"),
                 F.sum("amount_impact").alias("impact"),
                 F.coalesce(F.sum(F.when(F.col("amount_impact") < 0, F.col("amount_impact"))),
                            F.lit(ZERO)).cast(SUM_MONEY).alias("negative_impact")))


def leakage_by_region_month(spark: SparkSession, data_dir: str, tolerance: Decimal = DEFAULT_TOLERANCE) -> DataFrame:
    """Reconciliation rolled up by staged region, segment, month and category."""
    raw = RawTables(spark, data_dir)
    recon = reconcile(rated_usage(raw.usage, raw.tariffs), raw.billing, tolerance)
    labelled = recon.join(customer_labels(raw.customers), "customer_id", "left")
    return (labelled.groupBy("region", "segment", "m", "leakage_category")
            .agg(F.count(F.lit(1)).alias("months"),
                 F.sum("expected_amt").alias("expected_amt"),
                 F.sum("billed_amt").alias("billed_amt"),
                 F.sum("gap").alias("gap")))


# --- plan moves ------------------------------------------------------------------------------------

def rental_months(billing: DataFrame, tariffs: DataFrame) -> DataFrame:
    """One rental line per customer-month (the highest bill_id), with its list rental.

    Lines count when charge_type is RENTAL (trimmed, any case) and plan_id names a tariff.
    """
    plans = tariff_lookup(tariffs).select("plan_id", F.col("monthly_rental").alias("list_rental"))
    lines = (one_line_per_bill(billing.where(is_code("charge_type", "RENTAL")))
             .join(plans, "plan_id", "inner"))
    return (lines.groupBy("customer_id", month_start("bill_month").alias("bill_month"))
            .agg(F.max_by(F.struct("plan_id", "list_rental"), "bill_id").alias("_l"))
            .select("customer_id", "bill_month", F.col("_l.plan_id").alias("plan_id"),
                    F.col("_l.list_rental").alias("list_rental")))


def downgrade_signals(months: DataFrame) -> DataFrame:
    """Months whose list rental is below that of the customer's previous rental month."""
    w = Window.partitionBy("customer_id").orderBy("bill_month")
    prev = months.select("*", F.lag("plan_id").over(w).alias("prev_plan_id"),
                         F.lag("list_rental").over(w).alias("prev_rental"))
    return (prev.where(F.col("list_rental") < F.col("prev_rental"))
            .select("customer_id", "bill_month", "prev_plan_id", "plan_id",
                    (F.col("list_rental") - F.col("prev_rental")).cast(T.DecimalType(13, 2)).alias("rental_delta")))


def plan_downgrade_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribers whose rental moved to a cheaper plan from one billed month to the next."""
    raw = RawTables(spark, data_dir)
    return downgrade_signals(rental_months(raw.billing, raw.tariffs))


def downgrade_before_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of churners moved to a cheaper plan in their last two billed rental months, by segment."""
    raw = RawTables(spark, data_dir)
    months = rental_months(raw.billing, raw.tariffs)
    w = Window.partitionBy("customer_id").orderBy(F.col("bill_month").desc())
    last_two = months.select("customer_id", "bill_month", F.row_number().over(w).alias("_r")).where("_r <= 2")
    hit = (downgrade_signals(months).select("customer_id", "bill_month")
           .join(last_two, ["customer_id", "bill_month"], "left_semi")
           .select("customer_id").distinct().withColumn("_down", F.lit(1)))
    churners = distinct_customers(raw.customers).where(F.col("churn_flag") == F.lit(True))
    joined = churners.join(hit, "customer_id", "left")
    return (joined.groupBy(staged("segment").alias("segment"))
            .agg(F.count(F.lit(1)).alias("churners"), F.count("_down").alias("downgraded"))
            .withColumn("share", F.col("downgraded").cast("double") / F.col("churners").cast("double")))


# --- revenue trends on bills ---------------------------------------------------------------------------

def mom_revenue_drop(spark: SparkSession, data_dir: str, drop: Decimal = Decimal("0.30")) -> DataFrame:
    """Customer-months whose total bill fell by more than ``drop`` from the previous billed month."""
    billing = RawTables(spark, data_dir).billing
    monthly = (billing.groupBy("customer_id", month_start("bill_month").alias("bill_month"))
               .agg(F.sum("billed_amount").alias("revenue")))
    w = Window.partitionBy("customer_id").orderBy("bill_month")
    withprev = monthly.withColumn("prev_revenue", F.lag("revenue").over(w))
    return (withprev.withColumn("mom_delta", (F.col("revenue") - F.col("prev_revenue")).cast(T.DecimalType(23, 2)))
            .where(F.col("mom_delta") < -F.lit(Decimal(drop)) * F.col("prev_revenue"))
            .select("customer_id", "bill_month", "revenue", "prev_revenue", "mom_delta"))


def monthly_revenue_by_charge_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Billed revenue per month and charge type with the change from the calendar month before."""
    billing = RawTables(spark, data_dir).billing
    monthly = (billing.groupBy(month_start("bill_month").alias("bill_month"),
                               first_upper(F.trim("charge_type")).alias("charge_type"))
               .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("customer_id").alias("customers"),
                    F.sum("billed_amount").alias("revenue")))
    prev = monthly.select(F.add_months("bill_month", 1).alias("bill_month"), "charge_type",
                          F.col("revenue").alias("prev_revenue"))
    out = monthly.join(prev, ["bill_month", "charge_type"], "left")
    growth = F.when(F.col("prev_revenue") != 0,
                    (F.col("revenue") - F.col("prev_revenue")).cast("double") / F.col("prev_revenue").cast("double"))
    return out.select("bill_month", "charge_type", "lines", "customers", "revenue", "prev_revenue",
                      growth.alias("growth"))


# --- gaps between usage, bills and subscriptions ------------------------------------------------------

def unbilled_rental_months(spark: SparkSession, data_dir: str, period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Active subscriber months that carry no rental line at all."""
    raw = RawTables(spark, data_dir)
    active = active_customer_months(distinct_customers(raw.customers), period, keep=("base_plan_id",))
    rentals = (raw.billing.where(is_code("charge_type", "RENTAL"))
               .select("customer_id", month_start("bill_month").alias("month_start")).distinct())
    plans = tariff_lookup(raw.tariffs).select(F.col("plan_id").alias("base_plan_id"),
                                              F.col("monthly_rental").alias("expected_rental"))
    return (active.join(rentals, ["customer_id", "month_start"], "left_anti")
            .join(plans, "base_plan_id", "left")
            .select("customer_id", "month_start", "base_plan_id", "expected_rental"))


def unbilled_customer_months(spark: SparkSession, data_dir: str, period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Customer-months with usage by known subscribers in the period but no bill line at all."""
    raw = RawTables(spark, data_dir)
    usage = rated_usage(raw.usage.where(in_period("usage_date", period)), raw.tariffs)
    months = (usage.groupBy("customer_id", month_start("usage_date").alias("month_start"))
              .agg(F.count(F.lit(1)).alias("usage_records"), F.sum("expected_charge").alias("expected_amt")))
    billed = raw.billing.select("customer_id", month_start("bill_month").alias("month_start")).distinct()
    return (months.join(known_customer_ids(raw.customers), "customer_id", "left_semi")
            .join(billed, ["customer_id", "month_start"], "left_anti")
            .select("customer_id", "month_start", "usage_records", "expected_amt"))


def billing_without_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer-months that were billed although no usage record exists for them."""
    raw = RawTables(spark, data_dir)
    billed = (one_line_per_bill(raw.billing)
              .groupBy("customer_id", month_start("bill_month").alias("bill_month"))
              .agg(F.count(F.lit(1)).alias("line_count"), F.sum("billed_amount").alias("billed_amt")))
    used = raw.usage.select("customer_id", month_start("usage_date").alias("bill_month")).distinct()
    return billed.join(used, ["customer_id", "bill_month"], "left_anti").select(
        "customer_id", "bill_month", "line_count", "billed_amt")


# --- duplicates and line-level exceptions -------------------------------------------------------------

def duplicate_bill_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints that repeat within a customer-month under different bill ids."""
    billing = one_line_per_bill(RawTables(spark, data_dir).billing)
    return (billing.groupBy("customer_id", month_start("bill_month").alias("bill_month"), "bill_line_hash")
            .agg(F.count(F.lit(1)).alias("line_count"), F.sum("billed_amount").alias("total_amount"),
                 F.min("bill_id").alias("min_bill_id"), F.max("bill_id").alias("max_bill_id"))
            .where(F.col("line_count") >= 2))


def usage_cdr_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage events recorded more than once under different ids, with the extra records counted."""
    usage = RawTables(spark, data_dir).usage
    content = ["customer_id", "usage_date", "event_type", "units", "plan_id"]
    return (usage.groupBy(*content)
            .agg(F.count(F.lit(1)).alias("record_count"), F.count_distinct("usage_id").alias("distinct_ids"),
                 F.min("usage_id").alias("first_usage_id"))
            .where(F.col("distinct_ids") >= 2))


def rental_rate_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rental lines charged at an amount other than the full rental of the plan they name."""
    raw = RawTables(spark, data_dir)
    plans = tariff_lookup(raw.tariffs).select("plan_id", F.col("monthly_rental").alias("list_rental"))
    lines = one_line_per_bill(raw.billing.where(is_code("charge_type", "RENTAL"))).join(plans, "plan_id", "left")
    bad = F.col("list_rental").isNull() | F.col("billed_amount").isNull() | (F.col("billed_amount") != F.col("list_rental"))
    return (lines.where(bad)
            .select("bill_id", "customer_id", "bill_month", "plan_id", "billed_amount", "list_rental",
                    (F.col("billed_amount") - F.col("list_rental")).cast(T.DecimalType(13, 2)).alias("difference")))


BILL_LINE_REASONS = ("UNKNOWN_CUSTOMER", "UNKNOWN_PLAN", "MISALIGNED_MONTH", "NULL_AMOUNT", "BAD_CHARGE_TYPE")
CHARGE_TYPES = ("RENTAL", "USAGE")


def bill_line_reasons(billing: DataFrame, customers: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Each distinct bill line with the first reason it cannot be loaded (null when none)."""
    ids = known_customer_ids(customers).withColumn("_known_c", F.lit(True))
    plans = tariff_lookup(tariffs).select("plan_id").withColumn("_known_p", F.lit(True))
    lines = one_line_per_bill(billing).join(ids, "customer_id", "left").join(plans, "plan_id", "left")
    reason = first_match([
        (F.col("_known_c").isNull(), "UNKNOWN_CUSTOMER"),
        (F.col("_known_p").isNull(), "UNKNOWN_PLAN"),
        (F.col("bill_month") != month_start("bill_month"), "MISALIGNED_MONTH"),
        (F.col("billed_amount").isNull(), "NULL_AMOUNT"),
        (~F.coalesce(code("charge_type").isin(*CHARGE_TYPES), F.lit(False)), "BAD_CHARGE_TYPE"),
    ], None)
    return lines.withColumn("reason", reason).drop("_known_c", "_known_p")


def bill_line_exceptions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine bill lines that cannot be loaded cleanly; pass the rest on to the billing mart."""
    raw = RawTables(spark, data_dir)
    base = job_dir(spark, "bill_line_exceptions", out_dir)
    checked = bill_line_reasons(raw.billing, raw.customers, raw.tariffs).withColumn(
        "status", F.when(F.col("reason").isNull(), "loadable").otherwise("quarantine"))
    # One pass writes both tables: loadable lines (for the billing mart) and the quarantine.
    folders = publish_split(checked, f"{base}/bill_lines", "status", ("loadable", "quarantine"))
    like = checked.select("bill_id", "customer_id", "bill_month", "charge_type", "billed_amount", "reason")
    return read_split(spark, folders["quarantine"], like)


USAGE_REASONS = ("UNKNOWN_CUSTOMER", "UNKNOWN_PLAN", "OUT_OF_PERIOD", "BAD_UNITS")


def usage_reasons(usage: DataFrame, customers: DataFrame, tariffs: DataFrame,
                  period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Each usage record with the first reason it cannot be rated or billed (null when none).

    The subscriber check is a row-level lookup on a skewed key, so hot subscribers are
    served by a bounded broadcast and the rest by a shuffle join.
    """
    ids = known_customer_ids(customers).withColumn("_known_c", F.lit(True))
    plans = tariff_lookup(tariffs).select("plan_id").withColumn("_known_p", F.lit(True))
    marked = lookup_join(usage, ids, "customer_id", "left").join(plans, "plan_id", "left")
    reason = first_match([
        (F.col("_known_c").isNull(), "UNKNOWN_CUSTOMER"),
        (F.col("_known_p").isNull(), "UNKNOWN_PLAN"),
        (~in_period("usage_date", period), "OUT_OF_PERIOD"),
        (F.col("units").isNull() | (F.col("units") < 0), "BAD_UNITS"),
    ], None)
    return marked.withColumn("reason", reason).drop("_known_c", "_known_p")


def usage_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Split usage into clean records and a quarantine with the reason for each record."""
    raw = RawTables(spark, data_dir)
    base = job_dir(spark, "usage_quarantine", out_dir)
    checked = usage_reasons(raw.usage, raw.customers, raw.tariffs, period).withColumn(
        "status", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine"))
    # One pass writes both tables: clean usage and the quarantine with reasons.
    folders = publish_split(checked.select(*raw.usage.columns, "reason", "status"), f"{base}/usage", "status",
                            ("clean", "quarantine"))
    return read_split(spark, folders["quarantine"], checked.select(*raw.usage.columns, "reason"))


def plan_mismatch_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage of known subscribers reported under a plan other than their base plan, per customer-month,
    rated both at the reported plan and at the base plan (a switch or provisioning error that
    mis-rates usage without showing in usage-versus-bill totals)."""
    raw = RawTables(spark, data_dir)
    base = distinct_customers(raw.customers).select("customer_id", "base_plan_id").where(F.col("customer_id").isNotNull())
    usage = lookup_join(raw.usage, base, "customer_id", "inner").where(~F.col("plan_id").eqNullSafe(F.col("base_plan_id")))
    reported = rate_usage(usage, raw.tariffs, "charge_reported")
    both = rate_usage(reported.withColumnRenamed("plan_id", "_reported").withColumnRenamed("base_plan_id", "plan_id"),
                      raw.tariffs, "charge_base").withColumnRenamed("plan_id", "base_plan_id")
    out = (both.groupBy("customer_id", month_start("usage_date").alias("month_start"), "base_plan_id")
           .agg(F.count(F.lit(1)).alias("records"), F.sum("charge_reported").alias("charge_reported"),
                F.sum("charge_base").alias("charge_base")))
    return out.withColumn("difference", (F.col("charge_reported") - F.col("charge_base")).cast(T.DecimalType(23, 2)))


# --- customer view -------------------------------------------------------------------------------------

def customer_revenue_summary(spark: SparkSession, data_dir: str, tolerance: Decimal = DEFAULT_TOLERANCE) -> DataFrame:
    """Per subscriber: lifetime usage, billing, reconciliation findings and planted-fault impact."""
    raw = RawTables(spark, data_dir)
    # Usage is rated and summed per customer-month once; both the lifetime totals and the
    # reconciliation are derived from that aggregate.
    monthly = (rated_usage(raw.usage, raw.tariffs)
               .groupBy("customer_id", month_start("usage_date").alias("m"))
               .agg(F.count(F.lit(1)).alias("_records"), F.sum("expected_charge").alias("expected_amt")))
    usage = monthly.groupBy("customer_id").agg(F.sum("_records").alias("usage_records"),
                                               F.sum("expected_amt").alias("expected_total"))
    bills = raw.billing.groupBy("customer_id").agg(
        F.sum("billed_amount").alias("billed_total"),
        F.sum(F.when(is_code("charge_type", "USAGE"), F.col("billed_amount"))).alias("usage_billed"))
    expected = monthly.select("customer_id", "m", "expected_amt")
    recon = reconcile_expected(expected, raw.billing, tolerance).groupBy("customer_id").agg(
        F.count(F.when(F.col("leakage_category") == "UNBILLED_USAGE_LEAKAGE", 1)).alias("leakage_months"),
        F.count(F.when(F.col("leakage_category") == "OVER_BILLING_DUPLICATE", 1)).alias("duplicate_months"))
    ledger = raw.ledger.groupBy("customer_id").agg(F.sum("amount_impact").alias("ledger_impact"))
    base = distinct_customers(raw.customers).select("customer_key", "customer_id")
    out = (base.join(usage, "customer_id", "left").join(bills, "customer_id", "left")
           .join(recon, "customer_id", "left").join(ledger, "customer_id", "left"))
    zero = F.lit(ZERO)
    return out.select(
        "customer_key", "customer_id",
        F.coalesce("usage_records", F.lit(0)).cast("long").alias("usage_records"),
        F.coalesce("expected_total", zero).cast(SUM_MONEY).alias("expected_total"),
        F.coalesce("billed_total", zero).cast(SUM_MONEY).alias("billed_total"),
        F.coalesce("usage_billed", zero).cast(SUM_MONEY).alias("usage_billed"),
        F.coalesce("leakage_months", F.lit(0)).cast("long").alias("leakage_months"),
        F.coalesce("duplicate_months", F.lit(0)).cast("long").alias("duplicate_months"),
        F.coalesce("ledger_impact", zero).cast(SUM_MONEY).alias("ledger_impact"))


__all__ = [
    "control_test_scorecard", "detection_scorecard", "ledger_impact_by_month", "leakage_by_region_month", "plan_downgrade_signal",
    "downgrade_before_churn", "mom_revenue_drop", "monthly_revenue_by_charge_type", "unbilled_rental_months",
    "unbilled_customer_months", "billing_without_usage", "duplicate_bill_lines", "usage_cdr_duplicates",
    "rental_rate_mismatch", "bill_line_exceptions", "plan_mismatch_usage", "usage_quarantine", "customer_revenue_summary",
]
