"""The bill run, bill fingerprints, id assignment, sampling, fault injection and the billing gate.

The bill run turns rated usage into bill lines: one RENTAL line at the base plan's full
rental and one USAGE line with the month's rated usage, for every customer-month with
usage. Lines are fingerprinted and numbered without gaps in a stated order, with no
single-partition sort.

Fault injection is a control test: it plants duplicated, zeroed, mis-rated and
downgraded lines at set rates into clean bills and records each in a ledger, so the
detectors can be scored against an answer key. Samples are drawn by seeded hashes, so
the same input and seed plant the same faults whatever the partitioning. Each stage
reads the output of the one before (faults stack). Bill ids are unique, so sampled lines
are marked where they are, without a join.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.calendar import DEFAULT_PERIOD, BillingPeriod, month_start
from ..functions.fingerprint import line_fingerprint
from ..functions.labels import is_code
from ..operators.customers import distinct_customers
from ..operators.ids import sequential_ids
from ..operators.joins import broadcast_if_small
from ..operators.sampling import exact_size_sample, in_exact_sample
from ..operators.tariffs import message_rate, next_cheaper_plan, tariff_lookup
from ..operators.usage import monthly_expected, rated_usage
from ..sources.raw import RawTables
from ..sources.schemas import MONEY, RAW_SCHEMAS
from ..sources.storage import job_dir, materialize, publish_table

BILL_COLUMNS = [f.name for f in RAW_SCHEMAS["fact_billing"].fields]
LEDGER_COLUMNS = ["ledger_id", "bill_id", "customer_id", "bill_month", "charge_type", "anomaly_type",
                  "amount_impact", "detail"]
ZERO = Decimal("0.00")

# Default fault rates: share of USAGE lines duplicated, zeroed and mis-rated, and share of
# churners whose last rental lines are moved to a cheaper plan.
DUPLICATE_RATE = Decimal("0.015")
UNBILLED_RATE = Decimal("0.02")
RATING_ERROR_RATE = Decimal("0.01")
DOWNGRADE_RATE = Decimal("0.6")


# --- bill run ---------------------------------------------------------------------------------------------

def clean_billing(monthly: DataFrame, customers: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Bill lines for each customer-month in ``monthly`` (customer_id, m, expected_amt)."""
    plans = tariff_lookup(tariffs).select(F.col("plan_id").alias("_plan"),
                                                             F.col("monthly_rental").alias("_rental"))
    base = (distinct_customers(customers).select("customer_id", "base_plan_id")
            .where(F.col("customer_id").isNotNull()))
    months = monthly.join(base, "customer_id", "left").join(plans, F.col("base_plan_id") == F.col("_plan"), "left")
    rental = months.select("customer_id", F.col("m").alias("bill_month"), F.lit("RENTAL").alias("charge_type"),
                           F.col("base_plan_id").alias("plan_id"), F.col("_rental").cast(MONEY).alias("billed_amount"),
                           F.lit(0).alias("_kind"))
    usage = months.where(F.col("expected_amt") > 0).select(
        "customer_id", F.col("m").alias("bill_month"), F.lit("USAGE").alias("charge_type"),
        F.col("base_plan_id").alias("plan_id"), F.col("expected_amt").cast(MONEY).alias("billed_amount"),
        F.lit(1).alias("_kind"))
    lines = rental.unionByName(usage).withColumn("bill_line_hash", line_fingerprint())
    # Lines are distinct (one per kind and customer-month; all columns break any tie deterministically).
    numbered = sequential_ids(lines, ["_kind", "customer_id", "bill_month", "plan_id", "billed_amount"],
                              id_col="bill_id", distinct_rows=True)
    return numbered.select(*BILL_COLUMNS)


def run_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables(spark, data_dir)
    monthly = monthly_expected(rated_usage(raw.usage, raw.tariffs))
    return clean_billing(monthly, raw.customers, raw.tariffs)


def bill_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the monthly bill and publish the clean billing table partitioned by bill month."""
    return publish_table(run_bills(spark, data_dir), job_dir(spark, "bill_run", out_dir), partition_by=["bill_month"])


def bill_line_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """A recomputed content fingerprint for every bill line, repeats kept."""
    billing = RawTables(spark, data_dir).billing
    return billing.select("bill_id", line_fingerprint().alias("fingerprint"))


def number_usage(spark: SparkSession, data_dir: str, start: int = 0) -> DataFrame:
    """Number every usage record from ``start + 1`` by usage_date, customer_id, usage_id."""
    usage = RawTables(spark, data_dir).usage
    return sequential_ids(usage, ["usage_date", "customer_id", "usage_id"], id_col="seq", start=start)


def exact_usage_line_sample(spark: SparkSession, data_dir: str, rate: Decimal = DUPLICATE_RATE,
                            seed: int = 42) -> DataFrame:
    """A repeatable sample of exactly max(1, floor(n × rate)) USAGE bill lines."""
    billing = RawTables(spark, data_dir).billing
    return exact_size_sample(billing.where(is_code("charge_type", "USAGE")), rate, seed)


# --- fault injection ------------------------------------------------------------------------------------

def _usage_lines(billing: DataFrame) -> DataFrame:
    return billing.where(F.col("charge_type") == "USAGE")


def _sampled_usage(billing: DataFrame, rate, seed: int) -> Column:
    """Whether a line is one of the sampled USAGE lines."""
    return F.coalesce((F.col("charge_type") == "USAGE") & in_exact_sample(_usage_lines(billing), rate, seed), F.lit(False))


def _ledger_rows(df: DataFrame, anomaly_type: str, impact: Column, detail: Column) -> DataFrame:
    return df.select("bill_id", "customer_id", "bill_month", F.upper("charge_type").alias("charge_type"),
                     F.lit(anomaly_type).alias("anomaly_type"), impact.cast(MONEY).alias("amount_impact"),
                     detail.alias("detail"))


def inject_duplicates(billing: DataFrame, rate=DUPLICATE_RATE, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Append copies of sampled USAGE lines under new bill ids with the same fingerprint."""
    picked = _usage_lines(billing).where(_sampled_usage(billing, rate, seed))
    max_id = billing.agg(F.max("bill_id")).first()[0] or 0
    copies = sequential_ids(picked.withColumnRenamed("bill_id", "_orig"), ["_orig"], id_col="bill_id", start=max_id)
    ledger = _ledger_rows(picked, "OVER_BILLING_DUPLICATE", F.col("billed_amount"),
                          F.concat(F.lit("line repeated on the bill: "), F.col("billed_amount").cast("string")))
    return billing.unionByName(copies.select(*BILL_COLUMNS)), ledger


def inject_unbilled(billing: DataFrame, rate=UNBILLED_RATE, seed: int = 43) -> tuple[DataFrame, DataFrame]:
    """Set sampled USAGE lines to 0.00; the fingerprint is left as it was."""
    marked = billing.withColumn("_hit", _sampled_usage(billing, rate, seed))
    hit = F.col("_hit")
    ledger = _ledger_rows(marked.where(hit), "UNBILLED_USAGE_LEAKAGE", -F.col("billed_amount"),
                          F.concat(F.lit("usage line zeroed, was "), F.col("billed_amount").cast("string")))
    out = marked.withColumn("billed_amount", F.when(hit, F.lit(ZERO).cast(MONEY)).otherwise(F.col("billed_amount")))
    return out.select(*BILL_COLUMNS), ledger


def inject_rating_errors(billing: DataFrame, tariffs: DataFrame, rate=RATING_ERROR_RATE,
                         seed: int = 44) -> tuple[DataFrame, DataFrame]:
    """Re-rate sampled USAGE lines at another tariff; plan_id stays.

    The factor is the other plan's sum of minute, GB and message rates over the line's
    own (1 when its own is 0). The other plan is picked by a seeded hash of the line
    among the catalogue's other plans, numbered 1..k in plan_key order.
    """
    cat = tariff_lookup(tariffs).select("plan_key", "plan_id", (
        F.coalesce("per_min_rate", F.lit(0)) + F.coalesce("per_gb_rate", F.lit(0))
        + F.coalesce(message_rate(F.col("per_min_rate")), F.lit(0))).alias("_rate_sum"))
    numbered = cat.select("*", F.row_number().over(Window.orderBy("plan_key")).alias("_n"))
    k = numbered.count()
    if k < 2:
        return billing, _ledger_rows(billing.limit(0), "RATING_ERROR", F.lit(ZERO), F.lit(""))
    own = broadcast_if_small(numbered.select(F.col("plan_id").alias("_own_plan"), F.col("_n").alias("_own_n"),
                                             F.col("_rate_sum").alias("_own_sum")))
    other = broadcast_if_small(numbered.select(F.col("_n").alias("_other_n"), F.col("_rate_sum").alias("_other_sum"),
                                               F.col("plan_id").alias("_other_plan")))
    marked = billing.withColumn("_hit", _sampled_usage(billing, rate, seed)).join(own, F.col("plan_id") == F.col("_own_plan"), "left")
    # Choose 1..k-1 and skip the line's own plan number, so the other plan always differs.
    draw = F.pmod(F.xxhash64(F.lit(seed), "bill_id"), F.lit(k - 1)) + 1
    other_n = F.when(F.col("_own_n").isNotNull() & (draw >= F.col("_own_n")), draw + 1).otherwise(draw)
    marked = marked.withColumn("_other_n", F.when(F.col("_hit"), other_n)).join(other, "_other_n", "left")
    factor = F.when(F.coalesce(F.col("_own_sum"), F.lit(0)) == 0, F.lit(1)).otherwise(F.col("_other_sum") / F.col("_own_sum"))
    new_amount = F.bround(F.col("billed_amount") * factor, 2).cast(MONEY)
    hit = F.col("_hit")
    marked = marked.withColumn("_new", F.when(hit, new_amount))
    ledger = _ledger_rows(marked.where(hit), "RATING_ERROR", F.col("_new") - F.col("billed_amount"),
                          F.concat(F.lit("rated at "), F.coalesce(F.col("_other_plan"), F.lit("?")),
                                   F.lit(" instead of "), F.coalesce(F.col("plan_id"), F.lit("?"))))
    out = marked.withColumn("billed_amount", F.when(hit, F.col("_new")).otherwise(F.col("billed_amount")))
    return out.select(*BILL_COLUMNS), ledger


def inject_downgrades(billing: DataFrame, customers: DataFrame, tariffs: DataFrame, rate=DOWNGRADE_RATE,
                      seed: int = 45) -> tuple[DataFrame, DataFrame]:
    """Move the last one or two RENTAL lines of sampled churners to the next cheaper plan."""
    churners = distinct_customers(customers).where(F.col("churn_flag") == F.lit(True)).select("customer_id").distinct()
    picked = exact_size_sample(churners, rate, seed).withColumn("_keep", F.pmod(F.xxhash64(F.lit(seed), "customer_id"), F.lit(2)) + 1)
    rentals = billing.where(F.col("charge_type") == "RENTAL").join(picked, "customer_id", "inner")
    w = Window.partitionBy("customer_id").orderBy(F.col("bill_month").desc(), F.col("bill_id").desc())
    last = rentals.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= F.col("_keep"))
    cheaper = broadcast_if_small(next_cheaper_plan(tariffs).where(F.col("new_plan_id").isNotNull())
                                 .select(F.col("plan_id").alias("_from"), "new_plan_id", "new_rental"))
    moved = materialize(last.join(cheaper, F.col("plan_id") == F.col("_from"), "inner")
                        .select("bill_id", "new_plan_id", "new_rental").withColumn("_hit", F.lit(True)))
    marked = billing.join(broadcast_if_small(moved), "bill_id", "left")
    hit = F.col("_hit").isNotNull()
    ledger = _ledger_rows(marked.where(hit), "PRE_CHURN_DOWNGRADE", F.col("new_rental") - F.col("billed_amount"),
                          F.concat(F.lit("moved from "), F.col("plan_id"), F.lit(" to "), F.col("new_plan_id")))
    out = (marked.withColumn("plan_id", F.when(hit, F.col("new_plan_id")).otherwise(F.col("plan_id")))
           .withColumn("billed_amount", F.when(hit, F.col("new_rental")).otherwise(F.col("billed_amount"))))
    return out.select(*BILL_COLUMNS), ledger


def plant_faults(clean: DataFrame, customers: DataFrame, tariffs: DataFrame, seed: int = 42,
                 rates: dict | None = None) -> tuple[DataFrame, DataFrame]:
    """Duplicates, then zeroed lines, then rating errors, then downgrades; each sees the last.

    ``clean`` has a bill id of its own for each line, as a bill run gives them.
    """
    rates = rates or {}
    billing = materialize(clean)
    ledgers = []
    billing, led = inject_duplicates(billing, rates.get("duplicate", DUPLICATE_RATE), seed)
    ledgers.append(materialize(led))
    billing, led = inject_unbilled(billing, rates.get("unbilled", UNBILLED_RATE), seed + 1)
    ledgers.append(materialize(led))
    billing, led = inject_rating_errors(billing, tariffs, rates.get("rating_error", RATING_ERROR_RATE), seed + 2)
    ledgers.append(materialize(led))
    billing = materialize(billing)
    billing, led = inject_downgrades(billing, customers, tariffs, rates.get("downgrade", DOWNGRADE_RATE), seed + 3)
    ledgers.append(materialize(led))
    stage = F.lit(0)
    tagged = [led.withColumn("_stage", F.lit(i)) for i, led in enumerate(ledgers)]
    ledger = tagged[0]
    for extra in tagged[1:]:
        ledger = ledger.unionByName(extra)
    del stage
    ledger = sequential_ids(ledger, ["_stage", "bill_id", "customer_id", "bill_month"], id_col="ledger_id")
    return billing, ledger.select(*LEDGER_COLUMNS)


def fault_injection(spark: SparkSession, data_dir: str, out_dir: str | None = None, seed: int = 42) -> DataFrame:
    """Plant faults into a fresh bill run; write the faulted bills and the ledger; return the ledger."""
    raw = RawTables(spark, data_dir)
    base = job_dir(spark, "fault_injection", out_dir)
    final, ledger = plant_faults(run_bills(spark, data_dir), raw.customers, raw.tariffs, seed)
    publish_table(final, f"{base}/fact_billing", partition_by=["bill_month"])
    return publish_table(ledger, f"{base}/anomaly_ledger")


# --- billing gate ---------------------------------------------------------------------------------------

class BillingGateError(RuntimeError):
    """Raised when a billing gate check fails."""


GATE_TOLERANCE = Decimal("1.00")


def gate_checks(rated: DataFrame, clean: DataFrame, final: DataFrame, ledger: DataFrame,
                period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """One row per check with its value and whether it passed; a sum over nothing is null and never passes."""
    value_t = T.DecimalType(38, 2)
    usage_total = rated.agg(F.sum("expected_charge").alias("v"))
    clean_usage = clean.agg(F.sum(F.when(is_code("charge_type", "USAGE"), F.col("billed_amount"))).alias("cu"),
                            F.sum("billed_amount").alias("ct"))
    final_stats = final.agg(F.sum("billed_amount").alias("ft"),
                            F.count(F.when(F.col("bill_month") != month_start("bill_month"), 1)).alias("mis"),
                            F.count_distinct("bill_month").alias("card"))
    impact = ledger.agg(F.sum("amount_impact").alias("li"))
    one = usage_total.crossJoin(clean_usage).crossJoin(final_stats).crossJoin(impact)
    tol = F.lit(GATE_TOLERANCE)
    checks = [
        ("usage_tieout", F.abs(F.col("v") - F.col("cu")), lambda v: v < tol),
        ("ledger_tieout", F.abs(F.col("ft") - F.col("ct") - F.col("li")), lambda v: v < tol),
        ("month_alignment", F.col("mis"), lambda v: v == 0),
        ("month_cardinality", F.col("card"), lambda v: v <= F.lit(period.months)),
    ]
    rows = [one.select(F.lit(name).alias("check_name"), expr.cast(value_t).alias("value"))
            .withColumn("passed", F.coalesce(rule(F.col("value")), F.lit(False)))
            for name, expr, rule in checks]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def billing_gate(spark: SparkSession, data_dir: str, out_dir: str | None = None, fail: bool = True,
                 period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Gate bills before loading; raise when any check fails. Also publishes fault counts per type."""
    raw = RawTables(spark, data_dir)
    base = job_dir(spark, "billing_gate", out_dir)
    clean = publish_table(run_bills(spark, data_dir), f"{base}/fact_billing_clean")
    checks = publish_table(gate_checks(rated_usage(raw.usage, raw.tariffs), clean, raw.billing, raw.ledger, period),
                           f"{base}/checks")
    publish_table(raw.ledger.groupBy("anomaly_type").agg(F.count(F.lit(1)).alias("faults")), f"{base}/fault_counts")
    failed = [r["check_name"] for r in checks.where(~F.col("passed")).select("check_name").collect()]
    if fail and failed:
        raise BillingGateError(f"billing gate failed: {', '.join(sorted(failed))}")
    return checks


def billing_gate_report(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """The billing gate's checks and fault counts, published without stopping the run."""
    return billing_gate(spark, data_dir, out_dir, fail=False, period=period)


__all__ = ["bill_run", "billing_gate_report", "bill_line_fingerprint", "number_usage", "exact_usage_line_sample", "fault_injection",
           "billing_gate", "plant_faults", "clean_billing"]
