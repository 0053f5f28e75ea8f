"""Raw files bind to declared schemas by name, ignoring case; loading keeps every row."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from meterwise.plans.loading import raw_load
from meterwise.sources.raw import read_raw
from meterwise.sources.schemas import RAW_SCHEMAS


def test_binding_by_name_ignores_case_fills_missing_and_drops_extra(spark, scratch):
    folder = f"{scratch}/in"
    rows = [("P1", 1, D("10.5"), "x"), ("P1", 1, D("10.5"), "x"), (None, 2, None, "y")]
    df = spark.createDataFrame(rows, "PLAN_ID string, Plan_Key int, MONTHLY_RENTAL decimal(10,1), extra string")
    df.write.parquet(f"{folder}/tariff_plans.parquet")
    got = read_raw(spark, folder, "tariff_plans")
    assert got.schema == RAW_SCHEMAS["tariff_plans"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [(1, "P1", D("10.50"), None, None, None, None)] * 2 + [(2, None, None, None, None, None, None)], key=str)


def test_raw_load_counts_every_row_and_rerun_is_stable(spark, small_dir, scratch):
    first = dict(raw_load(spark, small_dir, out_dir=scratch).collect())
    second = dict(raw_load(spark, small_dir, out_dir=scratch).collect())
    import pyarrow.parquet as pq
    want = {t: pq.ParquetFile(f"{small_dir}/{t}.parquet").metadata.num_rows for t in RAW_SCHEMAS}
    assert first == second == want
    usage = spark.read.parquet(f"{scratch}/raw_load/fact_usage")
    assert dict(usage.dtypes)["usage_date"] == "date"
    assert usage.where(usage.usage_date < dt.date(1900, 1, 1)).count() == 0
