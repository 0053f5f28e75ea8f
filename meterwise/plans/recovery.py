"""Usage and revenue that mistakes would lose: records with mistyped ids, and customer-months billed wrongly.

``orphan_usage_recovery`` repairs the subscriber and plan ids of quarantined usage. ``billing_correction_run`` compares what each
customer-month owes, recovered usage included, with what was billed for usage, and adds one line for each month that is off.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import DEFAULT_PERIOD, BillingPeriod, in_period, month_start
from ..functions.fingerprint import line_fingerprint
from ..functions.labels import code, is_code
from ..operators.ids import sequential_ids
from ..operators.joins import broadcast_if_small, lookup_join
from ..operators.tariffs import rate_usage
from ..sources.raw import RawTables
from ..sources.schemas import MONEY
from ..sources.storage import job_dir, materialize, publish_split, publish_table, read_split
from .assurance import one_line_per_bill, usage_reasons
from .billing import BILL_COLUMNS
from .reconciliation import DEFAULT_TOLERANCE

ORPHANS = ("UNKNOWN_CUSTOMER", "UNKNOWN_PLAN")
RECOVERY_COLUMNS = ["usage_id", "customer_id", "plan_id", "fixed_customer_id", "fixed_plan_id", "recovered", "expected_charge"]


class BillingCorrectionError(RuntimeError):
    """Raised when corrected bills still don't agree with usage."""


def spellings(ids: Column, *more: str) -> Column:
    """All ids with the same spelling but for case and outer spaces, with other columns of theirs."""
    return F.array_sort(F.collect_set(F.struct(ids.alias("id"), *more)))


def only_match(stored: str, matches: str) -> Column:
    """The match spelled exactly like ``stored``, else the only one there is, else null."""
    exact = F.filter(matches, lambda m: m["id"] == F.col(stored))
    return F.when(F.size(exact) > 0, F.get(exact, F.lit(0))).when(F.size(matches) == 1, F.get(matches, F.lit(0)))


def recover_usage(raw: RawTables, period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Each usage record with an unknown subscriber or plan once, its repaired ids, and its charge if it can be rated now."""
    orphans = (usage_reasons(raw.usage, raw.customers, raw.tariffs, period).where(F.col("reason").isin(*ORPHANS))
               .dropDuplicates(["usage_id"]).withColumn("_spelling", code("customer_id")).withColumn("_plan", code("plan_id")))
    orphans = materialize(orphans)
    customers = (raw.customers.where("customer_id is not null").groupBy(code("customer_id").alias("_spelling"))
                 .agg(spellings(F.col("customer_id"), "base_plan_id").alias("_customers")))
    # A customer_id listed with several base plans is still one id.
    ids = F.array_distinct(F.transform("_customers", lambda c: F.struct(c["id"].alias("id"))))
    customers = customers.withColumn("_ids", ids)
    plans = (raw.tariffs.where("plan_id is not null").groupBy(code("plan_id").alias("_plan"))
             .agg(spellings(F.col("plan_id")).alias("_plans")))
    known = F.broadcast(raw.tariffs.agg(F.collect_set("plan_id").alias("_known")))  # one row with the whole catalogue's ids
    found = (lookup_join(orphans, customers, "_spelling", "left").withColumn("fixed_customer_id", only_match("customer_id", "_ids")["id"])
             .join(broadcast_if_small(plans), "_plan", "left").crossJoin(known))
    base = F.get(F.filter("_customers", lambda c: c["id"] == F.col("fixed_customer_id")), F.lit(0))["base_plan_id"]
    fixed = found.withColumn("fixed_plan_id", F.when(F.col("plan_id").isNotNull(), only_match("plan_id", "_plans")["id"])
                             .when(F.array_contains("_known", base), base))
    fixed = fixed.withColumn("recovered", F.col("fixed_customer_id").isNotNull() & F.col("fixed_plan_id").isNotNull()
                             & in_period("usage_date", period) & F.coalesce(F.col("units") >= 0, F.lit(False)))
    rated = rate_usage(fixed.withColumnsRenamed({"plan_id": "_stored_plan", "fixed_plan_id": "plan_id"}), raw.tariffs)
    return (rated.withColumnsRenamed({"plan_id": "fixed_plan_id", "_stored_plan": "plan_id"})
            .withColumn("expected_charge", F.when(F.col("recovered"), F.col("expected_charge")))
            .select(*RECOVERY_COLUMNS, "usage_date", "event_type", "units", "reason"))


def orphan_usage_recovery(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Repair mistyped subscriber and plan ids of usage; publish the recovered records as rated usage, the rest as quarantine."""
    found = recover_usage(RawTables(spark, data_dir), period).withColumn("status", F.when(F.col("recovered"), "rated").otherwise("quarantine"))
    folders = publish_split(found, f"{job_dir(spark, 'orphan_usage_recovery', out_dir)}/usage", "status", ("rated", "quarantine"))
    like = found.drop("status")
    return read_split(spark, folders["rated"], like).union(read_split(spark, folders["quarantine"], like)).select(*RECOVERY_COLUMNS)


def owed_by_month(raw: RawTables, period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """What each subscriber owes for the usage of each month: every record once, recovered ones under their repaired ids.

    A record that can be recovered has no charge under its stored ids, or no subscriber, so nothing counts twice.
    """
    def charges(rows: DataFrame, customer_id: str) -> DataFrame:
        return rows.where(in_period("usage_date", period)).select(
            "usage_id", F.col(customer_id).alias("customer_id"), month_start("usage_date").alias("m"), "expected_charge")

    rated = charges(rate_usage(raw.usage, raw.tariffs), "customer_id").dropDuplicates(["usage_id"])
    recovered = charges(recover_usage(raw, period).where("recovered"), "fixed_customer_id")
    return rated.union(recovered).groupBy("customer_id", "m").agg(F.sum("expected_charge").alias("expected"))


def billing_corrections(owed: DataFrame, billing: DataFrame, customers: DataFrame, tolerance: Decimal = DEFAULT_TOLERANCE,
                        period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """One unnumbered usage line for each customer-month whose usage lines are off by more than ``tolerance``."""
    lines = one_line_per_bill(billing.where(is_code("charge_type", "USAGE") & in_period("bill_month", period)))
    billed = lines.groupBy("customer_id", month_start("bill_month").alias("m")).agg(F.sum("billed_amount").alias("billed"))
    plan = F.min(F.struct("customer_key", "base_plan_id"))["base_plan_id"]
    plans = customers.where("customer_id is not null").groupBy("customer_id").agg(plan.alias("plan_id"))
    missing = F.coalesce("expected", F.lit(0)) - F.coalesce("billed", F.lit(0))
    off = owed.join(billed, ["customer_id", "m"], "full").withColumn("missing", missing).where(F.abs("missing") > F.lit(tolerance))
    return off.join(plans, "customer_id").select(
        "customer_id", F.col("m").alias("bill_month"), F.lit("USAGE").alias("charge_type"), "plan_id",
        F.col("missing").cast(MONEY).alias("billed_amount"))


def billing_correction_run(spark: SparkSession, data_dir: str, out_dir: str | None = None, tolerance: Decimal = DEFAULT_TOLERANCE,
                           period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Publish the bills with a correction line for each wrong customer-month, and return those lines.

    Raises `BillingCorrectionError`, and publishes nothing, if the corrected bills would still need a correction.
    """
    raw = RawTables(spark, data_dir)
    owed = materialize(owed_by_month(raw, period))
    lines = billing_corrections(owed, raw.billing, raw.customers, tolerance, period)
    highest = raw.billing.agg(F.max("bill_id")).first()[0] or 0
    numbered = sequential_ids(lines.withColumn("bill_line_hash", line_fingerprint()), ["customer_id", "bill_month"], id_col="bill_id",
                              start=highest, distinct_rows=True).select(*BILL_COLUMNS)
    corrections = materialize(numbered)
    corrected = raw.billing.select(*BILL_COLUMNS).unionByName(corrections)
    if not billing_corrections(owed, corrected, raw.customers, tolerance, period).isEmpty():
        raise BillingCorrectionError("corrected bills still differ from usage")
    base = job_dir(spark, "billing_correction_run", out_dir)
    publish_table(corrected.withColumn("month", month_start("bill_month")), f"{base}/billing", partition_by=["month"])
    return publish_table(corrections, f"{base}/corrections")
