"""The load validation reads the star schema as it was written: each check has an input that fails it."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from meterwise.plans import loading
from meterwise.sources.raw import RawTables, table_path


@pytest.fixture(scope="module")
def marts(spark, data_root, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("marts"))
    loading.publish_star(loading.StarSchema(spark, f"{data_root}/sf0.001"), folder)
    return folder


def values(spark, data_dir, folder):
    return {r.check_name: r.value for r in loading.validation_checks(RawTables(spark, data_dir), folder).collect()}


@pytest.mark.parametrize(("table", "change", "check"), [
    ("fact_usage", lambda df: df.where("usage_id % 3 > 0"), "layer_counts"),  # a half-written mart
    ("fact_usage_daily", lambda df: df.limit(5), "layer_counts"),
    ("dim_customer", lambda df: df.union(df.limit(2)), "dim_duplicates"),
    ("dim_date", lambda df: df.union(df.limit(1).withColumn("date_key", F.lit(1).cast("long"))), "date_grain"),
    ("dim_date", lambda df: df.union(df.where("date = date'2022-03-01'").withColumn("date_key", F.lit(2).cast("long"))), "fanout"),
    ("dim_plan", lambda df: df.where("plan_id <> 'POSTPAID_S'"), "orphan_usage"),
])
def test_a_damaged_table_fails_its_check(spark, small_dir, marts, scratch, table, change, check):
    before = values(spark, small_dir, marts)
    for r in spark.read.parquet(f"{marts}/load_counts").collect():
        df = spark.read.parquet(f"{marts}/{r.table_name}")
        (change(df) if r.table_name == table else df).write.parquet(f"{scratch}/{r.table_name}")
    spark.read.parquet(f"{marts}/load_counts").write.parquet(f"{scratch}/load_counts")
    after = values(spark, small_dir, scratch)
    assert after[check] > before[check]


def test_failed_checks_stop_a_pipeline(spark, small_dir, marts):
    report = loading.load_validation_report(spark, small_dir, marts_dir=marts)
    with pytest.raises(loading.LoadValidationError):
        loading.enforce_load_validation(report)
    passed = report.where("passed")
    assert loading.enforce_load_validation(passed) is passed


def test_tables_are_found_as_files_and_folders(spark, small_dir, scratch):
    RawTables(spark, small_dir).tariffs.write.parquet(f"{scratch}/tariff_plans")
    assert table_path(spark, f"file://{scratch}", "tariff_plans") == f"file://{scratch}/tariff_plans"
    assert RawTables(spark, f"file://{scratch}").tariffs.count() == 20
