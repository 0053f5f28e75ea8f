"""Month-end churn features of every subscriber, and a test of how well churn can be foreseen from them.

Usage and bills are summed once per subscriber and month into figures that add up (counts, sums, sums of squares, maxima). The
features at any month's end come from those figures alone, so a new month, or late usage of an old one, rates that month only.
No feature at a date depends on anything dated on or after it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.calendar import DEFAULT_PERIOD, BillingPeriod, add_months, month_index, month_start
from ..functions.labels import is_code
from ..operators.customers import active_customer_months, distinct_customers
from ..operators.ids import sequential_ids
from ..operators.joins import tasks_for
from ..operators.tariffs import rate_usage
from ..operators.usage import daily_charges
from ..sources.raw import RawTables
from ..sources.storage import job_dir, materialize
from ..sources.versions import VersionedTables, read_months
from .churn import matched_lines
from .closing import in_months, months_with_rows
from .reconciliation import SUM_MONEY

SQUARES = T.DecimalType(38, 4)
MONTH_FIGURES = T.StructType([T.StructField(name, kind) for name, kind in (
    ("customer_id", T.StringType()), ("m", T.DateType()),
    ("days", T.LongType()), ("charged_days", T.LongType()), ("charge", SUM_MONEY), ("squares", SQUARES), ("top_charge", SUM_MONEY),
    ("bill_dates", T.LongType()), ("priced_lines", T.LongType()), ("billed", SUM_MONEY), ("rental", SUM_MONEY))])
HISTORY_COLUMNS = ["customer_key", "as_of", "tenure_months", "avg_daily_charge", "usage_volatility", "max_daily_charge", "usage_days",
                   "avg_charge_last_3mo", "avg_charge_earlier", "usage_trend", "total_billed", "avg_bill_amount", "billing_months", "total_rental"]
#: The last month's rental beside the usual one shows moves to a cheaper plan; the last month's usage shows silence.
LATEST = ["rental_last_month", "avg_rental_earlier", "days_last_month"]


def month_figures(raw: RawTables, months: list[dt.date] | None = None, period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Usage and bills of each known subscriber and month, as figures that add up over months."""
    records = raw.usage.where(in_months("usage_date", months))
    usage, tasks = rate_usage(records, raw.tariffs), tasks_for(records)
    charge = F.col("daily_charge").cast("decimal(16,2)")
    used = daily_charges(usage, raw.customers, tasks).groupBy("customer_id", month_start("usage_date").alias("m")).agg(
        F.count(F.lit(1)).alias("days"), F.count("daily_charge").alias("charged_days"), F.sum(charge).alias("charge"),
        F.sum(charge * charge).alias("squares"), F.max("daily_charge").alias("top_charge"))
    lines = matched_lines(raw.billing.where(in_months("bill_month", months)), raw.customers, raw.tariffs, period)
    billed = lines.groupBy("customer_id", month_start("bill_month").alias("m")).agg(
        F.count_distinct("bill_month").alias("bill_dates"), F.count("billed_amount").alias("priced_lines"), F.sum("billed_amount").alias("billed"),
        F.sum(F.when(is_code("charge_type", "RENTAL"), F.col("billed_amount"))).alias("rental"))
    both = used.repartition(tasks, "customer_id", "m").join(billed.repartition(tasks, "customer_id", "m"), ["customer_id", "m"], "full")
    return both.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in MONTH_FIGURES])


def update_months(raw: RawTables, store: VersionedTables, months: list[dt.date] | None = None, period: BillingPeriod = DEFAULT_PERIOD) -> None:
    """Sum up ``months`` (first days), or all, and publish them; no other month's usage is read."""
    run = store.new_run()
    parts = months or months_with_rows(raw)
    month_figures(raw, months, period).sortWithinPartitions("m").write.partitionBy("m").parquet(f"{run}/figures")
    store.publish(run, [m.isoformat() for m in parts])


def stored_figures(store: VersionedTables) -> DataFrame:
    return read_months(store, "figures", store.spark.createDataFrame([], MONTH_FIGURES), "m")


def month_end_features(figures: DataFrame, customers: DataFrame, period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Features of each subscriber on the first day after each active month, from the figures of the months before."""
    ends = active_customer_months(distinct_customers(customers), period, keep=("customer_key", "signup_date"))
    ends = ends.withColumn("as_of", F.add_months("month_start", 1)).withColumn("_month", month_index("as_of")).drop("month_start")
    rows = ends.unionByName(figures.withColumn("_month", month_index("m")).drop("m"), allowMissingColumns=True)
    rows = rows.repartition(tasks_for(figures), "customer_id")
    by_month = Window.partitionBy("customer_id").orderBy("_month")
    before, recent = by_month.rangeBetween(Window.unboundedPreceding, -1), by_month.rangeBetween(-3, -1)
    earlier, last = by_month.rangeBetween(Window.unboundedPreceding, -4), by_month.rangeBetween(-1, -1)
    until_last = by_month.rangeBetween(Window.unboundedPreceding, -2)

    def mean(total: str, count: str, frame) -> Column:
        return F.sum(total).over(frame).cast("double") / F.nullif(F.sum(count).over(frame), F.lit(0))

    n, total = F.sum("charged_days").over(before), F.sum("charge").over(before)
    spread = (n * F.sum("squares").over(before) - total * total).cast("double")
    sums = {
        "avg_daily_charge": mean("charge", "charged_days", before),
        "usage_volatility": F.when(n > 1, F.sqrt(spread / (n * F.greatest(n - 1, F.lit(1))))),
        "max_daily_charge": F.max("top_charge").over(before), "usage_days": F.sum("days").over(before),
        "avg_charge_last_3mo": mean("charge", "charged_days", recent), "avg_charge_earlier": mean("charge", "charged_days", earlier),
        "total_billed": F.sum("billed").over(before), "avg_bill_amount": mean("billed", "priced_lines", before),
        "billing_months": F.sum("bill_dates").over(before), "total_rental": F.sum("rental").over(before),
        "rental_last_month": F.sum("rental").over(last).cast("double"),
        "avg_rental_earlier": F.avg("rental").over(until_last).cast("double"), "days_last_month": F.sum("days").over(last),
    }
    found = rows.withColumns(sums).where("as_of is not null")
    kinds = dict.fromkeys(("max_daily_charge", "total_billed", "total_rental"), SUM_MONEY) | dict.fromkeys(
        ("usage_days", "billing_months", "days_last_month"), T.LongType())
    found = found.withColumn("usage_trend", F.col("avg_charge_last_3mo") - F.col("avg_charge_earlier"))
    filled = {c: F.coalesce(F.col(c), F.lit(0)).cast(kinds.get(c, T.DoubleType())) for c in (*sums, "usage_trend")}
    tenure = (month_index("as_of") - month_index("signup_date")).cast("long")
    return found.withColumns(filled).withColumn("tenure_months", tenure).select(*HISTORY_COLUMNS, *LATEST)


def publish_history(raw: RawTables, folder: str, months: list[dt.date] | None = None, period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Bring the stored months up to date, then publish the history made from them; model jobs read what is returned."""
    figures, history = (VersionedTables(raw.spark, f"{folder}/{name}") for name in ("months", "history"))
    update_months(raw, figures, months, period)
    stored = stored_figures(figures)
    features = month_end_features(stored, raw.customers, period)
    run = history.new_run()
    features.repartition(tasks_for(stored), "as_of", F.pmod("customer_key", F.lit(16))).write.partitionBy("as_of").parquet(run)
    history.publish(run)
    return raw.spark.read.schema(features.schema).parquet(run).select(*features.columns)


def churn_feature_history(spark: SparkSession, data_dir: str, out_dir: str | None = None, months: list[dt.date] | None = None,
                          period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Publish the month-end features of every subscriber; with ``months``, only those are summed up anew."""
    folder = job_dir(spark, "churn_feature_history", out_dir, data_dir)
    return publish_history(RawTables(spark, data_dir), folder, months, period).select(*HISTORY_COLUMNS)


# --- back-test ------------------------------------------------------------------------------------------------

CUTOFFS = (dt.date(2022, 7, 1), dt.date(2022, 10, 1), dt.date(2023, 1, 1), dt.date(2023, 4, 1))
AHEAD_MONTHS = 3
INPUTS = [c for c in HISTORY_COLUMNS if c not in ("customer_key", "as_of")] + LATEST
TREES, DEPTH, SEED = 40, 6, 42
ROWS_PER_PARTITION = 100_000


def at_risk(history: DataFrame, customers: DataFrame, cutoff: dt.date) -> DataFrame:
    """Subscribers at a cutoff with their features and whether they leave in the months that follow (``label``)."""
    left = F.coalesce(F.col("churn_flag"), F.lit(False))
    there = (F.col("signup_date") < F.lit(cutoff)) & (~left | F.coalesce(F.col("churn_date") >= F.lit(cutoff), F.lit(False)))
    label = (left & (F.col("churn_date") < F.lit(add_months(cutoff, AHEAD_MONTHS)))).cast("double")
    people = distinct_customers(customers).where(there).select("customer_key", F.coalesce(label, F.lit(0.0)).alias("label"))
    known = history.where(F.col("as_of") == F.lit(cutoff)).select("customer_key", *[F.col(c).cast("double").alias(c) for c in INPUTS])
    return people.join(known.dropDuplicates(["customer_key"]), "customer_key", "left").fillna(0.0, INPUTS)


def scores_at(history: DataFrame, customers: DataFrame, cutoff: dt.date) -> DataFrame:
    """Score everyone at a cutoff with a model of who left in the months before it."""
    assembler = VectorAssembler(inputCols=INPUTS, outputCol="features")
    past = at_risk(history, customers, add_months(cutoff, -AHEAD_MONTHS))
    counts = past.agg(F.count("label"), F.sum("label")).first()
    now = assembler.transform(at_risk(history, customers, cutoff))
    if not counts[1] or counts[1] == counts[0]:  # nobody or everybody left: nothing to learn
        return now.select("customer_key", "label", F.lit(0.0).alias("score"))
    # The forest samples by partition and position, so it is repeatable only on rows in a fixed order.
    rows = past.repartition(counts[0] // ROWS_PER_PARTITION + 1, "customer_key").sortWithinPartitions("customer_key", *INPUTS)
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=SEED, minInstancesPerNode=5)
    # A fitted forest holds a summary with its session, which tasks can't always receive; a copy holds none.
    model = forest.fit(assembler.transform(rows)).copy()
    return model.transform(now).select("customer_key", "label", vector_to_array("probability")[1].alias("score"))


def ranking_quality(scored: DataFrame) -> DataFrame:
    """Per cutoff: subscribers, churners, AUC and the churners among the best-scored tenth, from ranks and without pairs.

    Equal scores share their mean rank, so a tie between a churner and another counts half.
    """
    order = [F.col("cutoff"), F.col("score").desc(), F.col("customer_key")]
    sizes = scored.groupBy("cutoff").agg(F.count(F.lit(1)).alias("subscribers"), F.sum("label").cast("long").alias("churners"))
    ranked = sequential_ids(scored, order, id_col="place", partitions=tasks_for(scored), distinct_rows=True)
    first = ranked.groupBy("cutoff").agg(F.min("place").alias("_first"))  # a few rows, one for each cutoff
    places = ranked.join(F.broadcast(first.join(sizes, "cutoff")), "cutoff").withColumn("place", F.col("place") - F.col("_first") + 1)
    top = (F.col("place") <= F.ceil(F.col("subscribers") / 10)).cast("long") * F.col("label").cast("long")
    ties = places.groupBy("cutoff", "subscribers", "churners", "score").agg(
        F.sum("label").cast("long").alias("_left"), F.min("place").alias("_low"), F.max("place").alias("_high"), F.sum(top).alias("_top"))
    # Twice the mean rank from below, so that all sums stay whole.
    twice = (F.col("_left") * (2 * (F.col("subscribers") + 1) - F.col("_low") - F.col("_high"))).cast("decimal(38,0)")
    totals = ties.groupBy("cutoff", "subscribers", "churners").agg(F.sum(twice).alias("_ranks"), F.sum("_top").alias("top_tenth_churners"))
    churners, others = F.col("churners"), F.col("subscribers") - F.col("churners")
    wins = (F.col("_ranks") - churners * (churners + 1)).cast("double") / 2
    return totals.select("cutoff", "subscribers", "churners",
                         F.when((churners > 0) & (others > 0), wins / (churners.cast("double") * others.cast("double"))).alias("auc"), "top_tenth_churners")


def churn_backtest(spark: SparkSession, data_dir: str, out_dir: str | None = None, cutoffs: tuple[dt.date, ...] = CUTOFFS,
                   period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Score subscribers at past dates with what was known then, and compare with who left in the next three months."""
    raw = RawTables(spark, data_dir)
    history = publish_history(raw, job_dir(spark, "churn_backtest", out_dir, data_dir), period=period)
    scored = None
    for cutoff in cutoffs:
        part = scores_at(history, raw.customers, cutoff).withColumn("cutoff", F.lit(cutoff))
        scored = part if scored is None else scored.unionByName(part)
    found = ranking_quality(materialize(scored))
    asked = spark.createDataFrame([(c,) for c in cutoffs], "cutoff date")
    return (asked.join(found, "cutoff", "left").select(
        "cutoff", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("subscribers", "churners")], "auc",
        F.coalesce("top_tenth_churners", F.lit(0)).alias("top_tenth_churners")))
