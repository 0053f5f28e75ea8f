"""Reviews of issued bills: the clean bills behind planted faults, evidence for the tolerance, and what moved revenue."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.calendar import DEFAULT_PERIOD, BillingPeriod, in_period, month_start
from ..functions.labels import is_code
from ..operators.customers import distinct_customers
from ..sources.raw import RawTables
from ..sources.storage import job_dir, materialize, publish_table
from .assurance import one_line_per_bill, usage_fault_months
from .reconciliation import SUM_MONEY, reconciliation_frame

DUPLICATE, DOWNGRADE = "OVER_BILLING_DUPLICATE", "PRE_CHURN_DOWNGRADE"
BRIDGE = ("opening", "new_amt", "returned_amt", "lost_amt", "rental_change", "usage_change", "closing")


def faults_by_line(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Each ledger row with the ``line`` (bill_id) that it concerns, null if there is none.

    A downgrade concerns the subscriber's rental line of its month, the lowest bill_id if there are several; any other fault
    the line that it names.
    """
    moved = F.coalesce(F.col("anomaly_type") == DOWNGRADE, F.lit(False))
    rentals = (lines.where(is_code("charge_type", "RENTAL")).groupBy("customer_id", month_start("bill_month").alias("_m"))
               .agg(F.min("bill_id").alias("line")))
    named = ledger.where(~moved).join(lines.select(F.col("bill_id").alias("line")), F.col("bill_id") == F.col("line"), "left")
    downgraded = ledger.where(moved).withColumn("_m", month_start("bill_month")).join(rentals, ["customer_id", "_m"], "left")
    return named.select(*ledger.columns, "line").unionByName(downgraded.select(*ledger.columns, "line"))


def recover_clean_bills(lines: DataFrame, faults: DataFrame, customers: DataFrame) -> DataFrame:
    """Bill lines as they were before the faults of ``faults_by_line``, without the copies that duplicates added."""
    is_kind = lambda kind: F.coalesce(F.col("anomaly_type") == kind, F.lit(False))
    per_line = faults.where("line is not null").groupBy(F.col("line").alias("bill_id")).agg(
        F.count(F.lit(1)).alias("faults"), F.sum(F.when(~is_kind(DUPLICATE), F.col("amount_impact"))).alias("_impact"),
        F.count_if(is_kind(DUPLICATE)).alias("_copies"), F.max(F.when(is_kind(DOWNGRADE), F.col("customer_id"))).alias("_moved"))
    base = (distinct_customers(customers).where("customer_id is not null").groupBy(F.col("customer_id").alias("_moved"))
            .agg(F.min(F.struct("customer_key", "base_plan_id"))["base_plan_id"].alias("_base")))
    # A copy directly follows its line among the subscriber's lines of equal content.
    alike = Window.partitionBy("customer_id", "bill_line_hash").orderBy("bill_id")
    return (lines.join(per_line.join(base, "_moved", "left"), "bill_id", "left")
            .withColumn("_copy", F.coalesce(F.lag("_copies").over(alike), F.lit(0)) > 0).where("not _copy")
            .select("bill_id", "customer_id", "bill_month", "charge_type",
                    F.when(F.col("_moved").isNotNull(), F.col("_base")).otherwise(F.col("plan_id")).alias("plan_id"), "billed_amount",
                    (F.col("billed_amount") - F.coalesce("_impact", F.lit(Decimal("0.00")))).cast(SUM_MONEY).alias("clean_amount"),
                    F.coalesce("faults", F.lit(0)).cast("long").alias("faults")))


def clean_bill_recovery(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Take every ledger fault back out of the issued bills and publish the clean ones.

    Ledger rows that concern no bill line are published beside them, in ``unmatched_faults``.
    """
    raw = RawTables(spark, data_dir)
    folder = job_dir(spark, "clean_bill_recovery", out_dir)
    lines = one_line_per_bill(raw.billing)
    faults = materialize(faults_by_line(lines, raw.ledger))
    publish_table(faults.where("line is null").drop("line"), f"{folder}/unmatched_faults")
    return publish_table(recover_clean_bills(lines, faults, raw.customers), f"{folder}/clean_bills")


def tolerance_curve(recon: DataFrame, ledger: DataFrame) -> DataFrame:
    """For every size of gap taken as tolerance: reconciled months flagged, planted faults among them, precision and recall.

    Sizes are dealt to tasks by range; each task adds up its own, and only one total for each task is summed in one place.
    """
    faulted = usage_fault_months(ledger).select("customer_id", "m").distinct().withColumn("_faulted", F.lit(1))
    always = F.col("gap").isNull() | ((F.col("dup_lines") > 0) & (F.col("gap") > 0))  # whatever the tolerance
    hit = F.coalesce("_faulted", F.lit(0))
    sizes = materialize(
        recon.join(faulted, ["customer_id", "m"], "left").groupBy(F.abs("gap").alias("tolerance"))
        .agg(F.count_if(always).alias("_always"), F.sum(F.when(always, hit).otherwise(0)).alias("_always_hit"),
             F.count_if(~always).alias("_n"), F.sum(F.when(always, 0).otherwise(hit)).alias("_hit"))
        .repartitionByRange(F.col("tolerance").desc()).withColumn("_part", F.spark_partition_id()))
    whole = sizes.agg(F.sum("_always").alias("_all"), F.sum("_always_hit").alias("_all_hit"),
                      F.sum(F.col("_always_hit") + F.col("_hit")).alias("_faults"))
    before = lambda c, w: F.coalesce(F.sum(c).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = Window.orderBy("_part")  # one row for each task
    totals = (sizes.groupBy("_part").agg(F.sum("_n").alias("_pn"), F.sum("_hit").alias("_ph"))
              .select("_part", before("_pn", parts).alias("_n0"), before("_ph", parts).alias("_h0")))
    larger = Window.partitionBy("_part").orderBy(F.col("tolerance").desc())
    return (sizes.where("tolerance is not null").join(F.broadcast(totals), "_part").crossJoin(F.broadcast(whole))
            .withColumn("flagged", F.col("_all") + F.col("_n0") + before("_n", larger))
            .withColumn("found", F.col("_all_hit") + F.col("_h0") + before("_hit", larger))
            .select(F.col("tolerance").cast(T.DecimalType(23, 2)).alias("tolerance"), "flagged", "found",
                    F.try_divide(F.col("found").cast("double"), F.col("flagged").cast("double")).alias("precision"),
                    F.try_divide(F.col("found").cast("double"), F.col("_faults").cast("double")).alias("recall")))


def reconciliation_tolerance_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customer-months each possible reconciliation tolerance flags, and how many planted faults it finds."""
    return tolerance_curve(reconciliation_frame(spark, data_dir), RawTables(spark, data_dir).ledger)


def bridge_revenue(billing: DataFrame, period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Per month after the first: last month's revenue, what new, returned, lost and staying subscribers changed, and this month's.

    Each subscriber-month meets its neighbours in a window of at most one row a month, then adds to its own month and the next.
    """
    amount = F.coalesce("billed_amount", F.lit(Decimal("0.00")))
    rental = F.coalesce(is_code("charge_type", "RENTAL"), F.lit(False))
    months = (one_line_per_bill(billing.where(in_period("bill_month", period)))
              .groupBy("customer_id", month_start("bill_month").alias("m"))
              .agg(F.sum(F.when(rental, amount).otherwise(0)).alias("rental"), F.sum(F.when(rental, 0).otherwise(amount)).alias("usage")))
    w = Window.partitionBy("customer_id").orderBy("m")
    total, last = F.col("rental") + F.col("usage"), F.lag("m").over(w)
    stayed = F.col("_last") == F.add_months("m", -1)
    leaves = F.coalesce(F.col("_next") != F.add_months("m", 1), F.lit(True))

    def adds(month, **amounts):
        return F.struct(month.alias("m"), *[F.coalesce(amounts.get(c, F.lit(None)), F.lit(0)).cast(SUM_MONEY).alias(c) for c in BRIDGE])

    sides = (months.withColumns({"_last": last, "_next": F.lead("m").over(w), "_rental": F.lag("rental").over(w), "_usage": F.lag("usage").over(w)})
             .select(F.explode(F.array(
                 adds(F.col("m"), closing=total, new_amt=F.when(F.col("_last").isNull(), total), returned_amt=F.when(~stayed, total),
                      rental_change=F.when(stayed, F.col("rental") - F.col("_rental")), usage_change=F.when(stayed, F.col("usage") - F.col("_usage"))),
                 adds(F.add_months("m", 1), opening=total, lost_amt=F.when(leaves, -total)))).alias("s")).select("s.*"))
    sums = sides.groupBy("m").agg(*[F.sum(c).alias(c) for c in BRIDGE])
    calendar = billing.sparkSession.range(1, period.months).select(F.add_months(F.lit(period.start), F.col("id").cast("int")).alias("m"))
    return calendar.join(sums, "m", "left").select("m", *[F.coalesce(c, F.lit(0)).cast(SUM_MONEY).alias(c) for c in BRIDGE])


def revenue_bridge(spark: SparkSession, data_dir: str, period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Explain each month's change in billed revenue by subscribers won, returned, lost and kept."""
    return bridge_revenue(RawTables(spark, data_dir).billing, period)
