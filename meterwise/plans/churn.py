"""Churn features, subscriber churn analytics, and the churn model jobs.

``churn_features`` is the one feature definition used by training, scoring, the weekly
monitor and the retention campaign. Usage and billing statistics are aggregated per
customer before they meet the subscriber table, and the recent/earlier split is a
one-row anchor (latest usage day, or a given ``as_of``) broadcast to the aggregation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.calendar import DEFAULT_PERIOD, BillingPeriod, month_index, month_start
from ..functions.labels import staged
from ..models import churn_model as cm
from ..operators.calendar import date_dimension
from ..operators.customers import distinct_customers, tenure_expr
from ..operators.joins import lookup_join, tasks_for
from ..operators.tariffs import plan_catalog, tariff_lookup
from ..operators.usage import daily_charges, rated_usage
from ..sources.raw import RawTables
from ..sources.storage import job_dir, publish_table
from .reconciliation import SUM_MONEY

FEATURE_COLUMNS = ["customer_key", "region", "segment", "tenure_months", "complaint_count", "churn_flag",
                   "plan_tier", "plan_type", "monthly_rental", "avg_daily_charge", "usage_volatility",
                   "max_daily_charge", "usage_days", "avg_charge_last_3mo", "avg_charge_earlier", "usage_trend",
                   "total_billed", "avg_bill_amount", "billing_months", "total_overage", "total_rental",
                   "overage_ratio"]


def staged_customers(customers: DataFrame, period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    return (distinct_customers(customers)
            .select("customer_key", "customer_id", staged("region").alias("region"), staged("segment").alias("segment"),
                    "signup_date", "base_plan_id", tenure_expr(period).alias("tenure_months"), "churn_flag",
                    "churn_date", "complaint_count"))


def usage_stats(daily: DataFrame, anchor: DataFrame) -> DataFrame:
    """Per-customer daily-charge statistics; ``anchor`` is a one-row frame holding ``as_of``."""
    daily = daily.crossJoin(F.broadcast(anchor))
    split = F.add_months(F.col("as_of"), -3)
    charge = F.col("daily_charge")
    recent = F.when(F.col("usage_date") >= split, charge)
    earlier = F.when(F.col("usage_date") < split, charge)
    return daily.groupBy("customer_id").agg(
        exact_mean(charge).alias("avg_daily_charge"), exact_deviation(charge).alias("usage_volatility"),
        F.max("daily_charge").alias("max_daily_charge"), F.count(F.lit(1)).alias("usage_days"),
        exact_mean(recent).alias("avg_charge_last_3mo"), exact_mean(earlier).alias("avg_charge_earlier"))


def exact_mean(money: Column) -> Column:
    """Mean from an exact decimal sum, so it doesn't depend on the order in which rows arrive."""
    return F.sum(money).cast("double") / F.nullif(F.count(money), F.lit(0))


def exact_deviation(money: Column) -> Column:
    """Sample standard deviation from exact decimal sums; null for fewer than two values."""
    money, n = money.cast("decimal(16,2)"), F.count(money)
    spread = n * F.sum(money * money) - F.sum(money) * F.sum(money)
    return F.when(n > 1, F.sqrt(spread.cast("double") / (n * F.greatest(n - 1, F.lit(1)))))


def matched_lines(billing: DataFrame, customers: DataFrame, tariffs: DataFrame, period: BillingPeriod) -> DataFrame:
    """Bill lines that match the customer, plan and date dimensions, dealt out by customer."""
    tasks = tasks_for(billing)
    plans = tariff_lookup(tariffs).select("plan_id")
    dates = F.broadcast(date_dimension(billing.sparkSession, period).select(F.col("date").alias("bill_month")))
    known = customers.select("customer_id").where(F.col("customer_id").isNotNull()).repartition(tasks, "customer_id").distinct()
    return (billing.join(plans, "plan_id", "left_semi").join(dates, "bill_month", "left_semi")
            .repartition(tasks, "customer_id").join(known, "customer_id"))


def billing_stats(billing: DataFrame, customers: DataFrame, tariffs: DataFrame, period: BillingPeriod) -> DataFrame:
    """Statistics over the bill lines of each customer."""
    lines = matched_lines(billing, customers, tariffs, period)
    kind = staged("charge_type")
    zero = F.lit(0)
    return lines.groupBy("customer_id").agg(
        F.sum("billed_amount").alias("total_billed"), exact_mean(F.col("billed_amount")).alias("avg_bill_amount"),
        F.count_distinct("bill_month").alias("billing_months"),
        F.sum(F.when(kind == "Overage", F.col("billed_amount")).otherwise(zero)).alias("total_overage"),
        F.sum(F.when(kind == "Rental", F.col("billed_amount")).otherwise(zero)).alias("total_rental"))


def usage_anchor(daily: DataFrame, as_of: dt.date | None) -> DataFrame:
    """One row with the recent/earlier split day: ``as_of`` if given, else the latest usage day.

    Kept inside the plan (a one-row aggregate broadcast to the statistics), so the daily
    aggregation is shuffled once and reused rather than run again by a separate action.
    """
    if as_of is not None:
        return daily.sparkSession.range(1).select(F.lit(as_of).cast("date").alias("as_of"))
    return daily.agg(F.max("usage_date").alias("as_of"))


def churn_features(spark: SparkSession, raw: RawTables, as_of: dt.date | None = None,
                   subset: DataFrame | None = None, period: BillingPeriod = DEFAULT_PERIOD,
                   keep_id: bool = False) -> tuple[DataFrame, DataFrame]:
    """The 22-column feature table (plus customer_id, base plan, signup date and the anchor
    day ``as_of`` when ``keep_id``) and the one-row anchor frame.

    ``subset`` (customer_key, customer_id, …) restricts the rows; facts are then semi-joined
    to those subscribers before aggregating, so a small cohort reads little. The anchor is
    always taken over all known subscribers' usage.
    """
    customers = staged_customers(raw.customers, period)
    if subset is not None:
        customers = subset
    tasks = tasks_for(raw.usage)
    daily_all = daily_charges(rated_usage(raw.usage, raw.tariffs), raw.customers, tasks)
    anchor = usage_anchor(daily_all, as_of)
    ids = customers.select("customer_id").distinct()
    if subset is None:
        daily, billing = daily_all, raw.billing
    else:
        billing = raw.billing.join(ids, "customer_id", "left_semi")
        if as_of is None:
            # The anchor already aggregates all usage; reuse that aggregate and keep the subset's days.
            daily = daily_all.join(ids, "customer_id", "left_semi")
        else:
            # With a given anchor, only the subset's usage is read: restrict rows before rating and
            # aggregating, with hot ids served by a bounded broadcast.
            usage = lookup_join(raw.usage, ids, "customer_id", "left_semi")
            daily = daily_charges(rated_usage(usage, raw.tariffs), raw.customers, tasks)
    ustats = usage_stats(daily, anchor)
    bstats = billing_stats(billing, raw.customers, raw.tariffs, period)
    cat = plan_catalog(tariff_lookup(raw.tariffs)).select(
        F.col("plan_id").alias("base_plan_id"), F.col("tier").alias("plan_tier"), "plan_type", "monthly_rental")
    joined = (customers.join(cat, "base_plan_id", "left").join(ustats, "customer_id", "left")
              .join(bstats, "customer_id", "left"))
    z = F.lit(0.0)
    zero_money = F.lit(0).cast(SUM_MONEY)
    cols = [
        "customer_key", "region", "segment", "tenure_months", "complaint_count", "churn_flag", "plan_tier",
        "plan_type", "monthly_rental",
        F.coalesce("avg_daily_charge", z).alias("avg_daily_charge"),
        F.coalesce("usage_volatility", z).alias("usage_volatility"),
        F.coalesce(F.col("max_daily_charge"), zero_money).cast(SUM_MONEY).alias("max_daily_charge"),
        F.coalesce("usage_days", F.lit(0)).cast("long").alias("usage_days"),
        F.coalesce("avg_charge_last_3mo", z).alias("avg_charge_last_3mo"),
        F.coalesce("avg_charge_earlier", z).alias("avg_charge_earlier"),
        F.coalesce(F.col("avg_charge_last_3mo") - F.col("avg_charge_earlier"), z).alias("usage_trend"),
        F.coalesce(F.col("total_billed"), zero_money).cast(SUM_MONEY).alias("total_billed"),
        F.coalesce("avg_bill_amount", z).alias("avg_bill_amount"),
        F.coalesce("billing_months", F.lit(0)).cast("long").alias("billing_months"),
        F.coalesce(F.col("total_overage"), zero_money).cast(SUM_MONEY).alias("total_overage"),
        F.coalesce(F.col("total_rental"), zero_money).cast(SUM_MONEY).alias("total_rental"),
        F.when(F.col("total_rental") > 0,
               F.col("total_overage").cast("double") / F.col("total_rental").cast("double")).otherwise(z)
        .alias("overage_ratio"),
    ]
    if keep_id:
        joined = joined.crossJoin(F.broadcast(anchor))
        cols = cols + ["customer_id", "base_plan_id", "signup_date", "as_of"]
    return joined.select(*cols), anchor


def churn_feature_table(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                        as_of: dt.date | None = None) -> DataFrame:
    """Build and publish the churn feature table, one row per subscriber."""
    features, _ = churn_features(spark, RawTables(spark, data_dir), as_of)
    return publish_table(features, job_dir(spark, "churn_feature_table", out_dir))


# --- subscriber churn analytics -----------------------------------------------------------------------------

def _churn_month() -> F.Column:
    return F.when(F.col("churn_flag") == F.lit(True), month_start("churn_date"))


def signup_cohort_retention(spark: SparkSession, data_dir: str, period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Of the subscribers who signed up in each month, how many were still active k months later."""
    c = distinct_customers(RawTables(spark, data_dir).customers)
    c = c.where(F.col("signup_date").isNotNull() & ~((F.col("churn_flag") == F.lit(True)) & F.col("churn_date").isNull()))
    groups = (c.groupBy(month_start("signup_date").alias("cohort"), _churn_month().alias("churn_m"))
              .agg(F.count(F.lit(1)).alias("n")))
    last = F.lit(period.last_month)
    horizon = month_index(last) - month_index("cohort")
    expanded = groups.where(horizon >= 0).select("cohort", "churn_m", "n",
                                                 F.explode(F.sequence(F.lit(0), horizon.cast("int"))).alias("k"))
    alive = F.col("churn_m").isNull() | (F.col("churn_m") >= F.add_months("cohort", F.col("k")))
    return (expanded.groupBy("cohort", "k")
            .agg(F.sum("n").alias("cohort_size"), F.sum(F.when(alive, F.col("n")).otherwise(0)).alias("active"))
            .select("cohort", F.col("k").cast("int").alias("k"), F.col("cohort_size").cast("long").alias("cohort_size"),
                    F.col("active").cast("long").alias("active"),
                    (F.col("active").cast("double") / F.col("cohort_size").cast("double")).alias("retention")))


def monthly_churn_rate(spark: SparkSession, data_dir: str, period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Subscribers churned in each month over subscribers active at its start."""
    c = distinct_customers(RawTables(spark, data_dir).customers)
    c = c.where(F.col("signup_date").isNotNull() & ~((F.col("churn_flag") == F.lit(True)) & F.col("churn_date").isNull()))
    groups = (c.groupBy(month_start("signup_date").alias("signup_m"), _churn_month().alias("churn_m"))
              .agg(F.count(F.lit(1)).alias("n")))
    lo = F.greatest("signup_m", F.lit(period.start))
    hi = F.least(F.coalesce("churn_m", F.lit(period.last_month)), F.lit(period.last_month))
    active = (groups.where(lo <= hi).select(F.explode(F.sequence(lo, hi, F.expr("interval 1 month"))).alias("month_start"), "n")
              .groupBy("month_start").agg(F.sum("n").alias("active_at_start")))
    churned = (groups.where(F.col("churn_m").isNotNull()).groupBy(F.col("churn_m").alias("month_start"))
               .agg(F.sum("n").alias("churned")))
    months = spark.range(1).select(F.explode(F.sequence(F.lit(period.start), F.lit(period.last_month),
                                                        F.expr("interval 1 month"))).alias("month_start"))
    out = months.join(active, "month_start", "left").join(churned, "month_start", "left")
    a = F.coalesce("active_at_start", F.lit(0)).cast("long")
    ch = F.coalesce("churned", F.lit(0)).cast("long")
    return out.select("month_start", a.alias("active_at_start"), ch.alias("churned"),
                      F.when(a > 0, ch.cast("double") / a.cast("double")).alias("churn_rate"))


def churn_rate_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of subscribers who churned, per plan type and tier of their base plan."""
    raw = RawTables(spark, data_dir)
    cat = plan_catalog(tariff_lookup(raw.tariffs)).select(
        F.col("plan_id").alias("base_plan_id"), "plan_type", "tier")
    c = distinct_customers(raw.customers).join(cat, "base_plan_id", "left")
    return (c.groupBy("plan_type", "tier")
            .agg(F.count(F.lit(1)).alias("customers"), F.count(F.when(F.col("churn_flag") == F.lit(True), 1)).alias("churned"))
            .withColumn("churn_share", F.col("churned").cast("double") / F.col("customers").cast("double")))


def complaint_churn_profile(spark: SparkSession, data_dir: str, period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Share of subscribers who churned, and their mean tenure, by number of complaints."""
    c = distinct_customers(RawTables(spark, data_dir).customers)
    band = (F.when(F.col("complaint_count").isNull(), "unknown")
            .when(F.col("complaint_count") >= 5, "5+").otherwise(F.col("complaint_count").cast("string")))
    return (c.select(band.alias("complaint_band"), "churn_flag", tenure_expr(period).alias("t"))
            .groupBy("complaint_band")
            .agg(F.count(F.lit(1)).alias("customers"), F.count(F.when(F.col("churn_flag") == F.lit(True), 1)).alias("churned"),
                 F.avg(F.col("t").cast("double")).alias("mean_tenure"))
            .select("complaint_band", "customers", "churned",
                    (F.col("churned").cast("double") / F.col("customers").cast("double")).alias("churn_share"),
                    "mean_tenure"))


def silent_active_months(spark: SparkSession, data_dir: str, period: BillingPeriod = DEFAULT_PERIOD) -> DataFrame:
    """Months in which a subscriber was active but produced no usage record at all."""
    from ..operators.customers import active_customer_months
    raw = RawTables(spark, data_dir)
    active = active_customer_months(distinct_customers(raw.customers), period, keep=("segment",))
    used = raw.usage.select("customer_id", month_start("usage_date").alias("month_start")).distinct()
    return (active.join(used, ["customer_id", "month_start"], "left_anti")
            .select("customer_id", "month_start", staged("segment").alias("segment")))


# --- model jobs -----------------------------------------------------------------------------------------------

def model_dir(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> str:
    return job_dir(spark, "churn_model", out_dir, data_dir)


def trained_model(spark: SparkSession, data_dir: str, out_dir: str | None = None):
    """The saved churn model, trained and saved first if this run has none."""
    path = model_dir(spark, data_dir, out_dir)
    model = cm.load_if_present(spark, path)
    if model is None:
        features, _ = churn_features(spark, RawTables(spark, data_dir))
        model = cm.train(features, path)
    return model


def churn_model_training(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train on 80% of subscribers, save the model and its importances, report holdout metrics."""
    features, _ = churn_features(spark, RawTables(spark, data_dir))
    path = model_dir(spark, data_dir, out_dir)
    model = cm.train(features, path)
    publish_table(cm.feature_importance(spark, model), f"{path}_importance")
    return cm.holdout_metrics(model, features)


def churn_scoring(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score every subscriber in the feature table with the saved model."""
    model = trained_model(spark, data_dir, out_dir)
    features, _ = churn_features(spark, RawTables(spark, data_dir))
    return cm.score(model, features).select("customer_key", "predicted_churn", "churn_probability")


def churn_feature_importance(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The model's 20 inputs ranked by importance."""
    return cm.feature_importance(spark, trained_model(spark, data_dir, out_dir))


def churn_top_risks(spark: SparkSession, data_dir: str, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """The ``k`` active subscribers the model considers most likely to leave."""
    model = trained_model(spark, data_dir, out_dir)
    features, _ = churn_features(spark, RawTables(spark, data_dir))
    scored = cm.score(model, features.where(F.col("churn_flag") == F.lit(False)))
    return (scored.orderBy(F.col("churn_probability").desc(), F.col("customer_key").asc()).limit(k)
            .select("customer_key", "predicted_churn", "churn_probability"))


def churn_model_tuning(spark: SparkSession, data_dir: str, out_dir: str | None = None, folds: int = 3) -> DataFrame:
    """Cross-validate a grid of model settings, save the best model, report every setting."""
    features, _ = churn_features(spark, RawTables(spark, data_dir))
    return cm.tune(spark, features, job_dir(spark, "churn_model_tuned", out_dir, data_dir), folds)


__all__ = ["churn_feature_table", "signup_cohort_retention", "monthly_churn_rate", "churn_rate_by_plan",
           "complaint_churn_profile", "silent_active_months", "churn_model_training", "churn_scoring",
           "churn_feature_importance", "churn_top_risks", "churn_model_tuning", "FEATURE_COLUMNS"]
