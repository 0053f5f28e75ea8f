"""Physical plans stay on the JVM, never form a cartesian product, push filters to the scan,
and monthly jobs converge whatever order or how often they run."""

from __future__ import annotations

import datetime as dt

import pytest

from meterwise.cli import JOBS
from meterwise.plans import reconciliation
from meterwise.sources.raw import RawTables
from meterwise.sources.versions import VersionedTables, read_months

PLAIN = ["revenue_reconciliation", "detection_scorecard", "leakage_by_region_month", "customer_revenue_summary",
         "usage_mix_by_event_type_month", "rolling_usage_90_rows", "rolling_usage_90_days", "daily_charge_outliers",
         "mom_revenue_drop", "plan_downgrade_signal", "unbilled_rental_months", "silent_active_months",
         "usage_cdr_duplicates", "monthly_churn_rate", "signup_cohort_retention", "churn_rate_by_plan",
         "approx_daily_charge_quantiles", "weekend_usage_share", "arpu_by_segment_month"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAIN)
def test_no_python_rows_or_cartesian_products(spark, small_dir, name):
    text = plan_text(JOBS[name](spark, small_dir))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert marker not in text, f"{name} plans {marker}"


def test_month_run_pushes_its_date_range_to_the_scan(spark, small_dir):
    raw = RawTables(spark, small_dir)
    from pyspark.sql import functions as F
    usage = raw.usage.where((F.col("usage_date") >= F.lit(dt.date(2022, 3, 1))) & (F.col("usage_date") < F.lit(dt.date(2022, 4, 1))))
    text = plan_text(usage.select("customer_id"))
    assert "PushedFilters: [IsNotNull(usage_date), GreaterThanOrEqual(usage_date,2022-03-01)" in text
    assert "ReadSchema: struct<customer_id:string,usage_date:date>" in text


def test_month_upsert_is_idempotent_and_order_free(spark, small_dir, scratch):
    months = [dt.date(2022, 3, 1), dt.date(2022, 1, 1), dt.date(2022, 3, 1), dt.date(2022, 2, 1)]
    got = reconciliation.reconciliation_month_upsert(spark, small_dir, out_dir=scratch, months=months)
    want = reconciliation.reconciliation_frame(spark, small_dir).where("m < date'2022-04-01' and m >= date'2022-01-01'")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_a_month_without_usage_loses_its_old_rows(spark, small_dir, scratch):
    month, store = dt.date(2022, 2, 1), VersionedTables(spark, f"{scratch}/recon")
    like = reconciliation.reconciliation_frame(spark, small_dir)
    reconciliation.reconcile_month(spark, small_dir, month, store)
    reconciliation.reconcile_month(spark, small_dir, dt.date(2022, 3, 1), store)
    assert read_months(store, "reconciliation", like, "m").where("m = date'2022-02-01'").count() > 0
    from meterwise.operators.usage import rated_usage
    raw = RawTables(spark, small_dir)
    rated_usage(raw.usage, raw.tariffs).selectExpr("*", "cast(trunc(usage_date, 'month') as date) as usage_month").where(
        "usage_month <> date'2022-02-01'").write.parquet(f"{scratch}/rated")
    reconciliation.reconcile_month(spark, small_dir, month, store, rated_path=f"{scratch}/rated")
    left = {r.m for r in read_months(store, "reconciliation", like, "m").select("m").distinct().collect()}
    assert left == {dt.date(2022, 3, 1)}


@pytest.mark.parametrize("as_of", [dt.date(2023, 5, 15), None])
def test_cohort_features_equal_full_features(spark, small_dir, as_of):
    from meterwise.plans.churn import churn_features, staged_customers
    from pyspark.sql import functions as F
    raw = RawTables(spark, small_dir)
    cohort = staged_customers(raw.customers).where(F.col("complaint_count") >= 1)
    sub, _ = churn_features(spark, raw, as_of=as_of, subset=cohort)
    full, _ = churn_features(spark, raw, as_of=as_of)
    keys = cohort.select("customer_key")
    assert sorted(map(tuple, sub.collect())) == sorted(map(tuple, full.join(keys, "customer_key", "left_semi").collect()))


def test_clean_and_quarantined_usage_are_exactly_the_input(spark, odd_dir, scratch):
    from collections import Counter

    from meterwise.plans.assurance import usage_quarantine
    usage_quarantine(spark, odd_dir, out_dir=scratch)
    raw = RawTables(spark, odd_dir).usage
    clean = spark.read.schema(raw.schema).parquet(f"{scratch}/usage_quarantine/usage/status=clean").select(*raw.columns)
    quarantined = spark.read.parquet(f"{scratch}/usage_quarantine/usage/status=quarantine").select(*raw.columns)
    assert Counter(map(tuple, clean.unionByName(quarantined).collect())) == Counter(map(tuple, raw.collect()))


def test_month_upsert_from_month_partitioned_rated_usage(spark, small_dir, scratch):
    from meterwise.plans.rating import usage_rating
    usage_rating(spark, small_dir, out_dir=f"{scratch}/rated")
    months = [dt.date(2022, 5, 1), dt.date(2023, 6, 1)]
    plain = reconciliation.reconciliation_month_upsert(spark, small_dir, out_dir=f"{scratch}/a", months=months)
    pruned = reconciliation.reconciliation_month_upsert(spark, small_dir, out_dir=f"{scratch}/b", months=months,
                                                        rated_path=f"{scratch}/rated/usage_rating")
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, pruned.collect()))
    assert plain.count() > 0
