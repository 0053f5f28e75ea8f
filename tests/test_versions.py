"""Versioned tables: stops during publishing, merges in any number, and months closed in any order."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import types as T

from meterwise.plans import closing
from meterwise.plans.rating import merge_usage_batch, rated_table
from meterwise.sources.raw import RawTables
from meterwise.sources.versions import MergedTable, VersionedTables

from .conftest import same_rows

SCHEMA = T.StructType([T.StructField("k", T.LongType()), T.StructField("part", T.StringType()), T.StructField("v", T.StringType())])


class Stopped(RuntimeError):
    pass


def stop(*args, **kwargs):
    raise Stopped


@pytest.mark.parametrize("partition_by", [None, ["part"]])
def test_newest_row_of_each_key_wins(spark, scratch, partition_by):
    table = MergedTable(spark, f"{scratch}/t", SCHEMA, ["k", "part"], partition_by)
    assert table.read().collect() == []
    rng, want = random.Random(4), {}
    for batch in range(19):
        rows = {(rng.randrange(30), rng.choice("ab")): f"{batch}" if batch % 3 else None for _ in range(6)}
        want |= rows
        table.merge(spark.createDataFrame([(*k, v) for k, v in rows.items()], SCHEMA))
    assert {(r.k, r.part): r.v for r in table.read().collect()} == want
    assert len(table.store.current()["all"]) == 5  # 19 batches: two groups of eight, and three


def test_a_merge_stopped_while_publishing_loses_nothing(spark, small_dir, scratch, monkeypatch):
    raw = RawTables(spark, small_dir)
    table = rated_table(spark, f"{scratch}/rated")
    merge_usage_batch(raw.usage.where("usage_id % 2 = 0"), raw.tariffs, table)
    before = table.read().collect()
    with monkeypatch.context() as patch:
        patch.setattr(VersionedTables, "publish", stop)
        with pytest.raises(Stopped):
            merge_usage_batch(raw.usage, raw.tariffs, table)
    assert same_rows(table.read().collect(), before)
    merge_usage_batch(raw.usage, raw.tariffs, table)
    assert table.read().count() == raw.usage.select("usage_id").distinct().count()


def test_months_close_in_any_order_and_after_a_stop(spark, small_dir, scratch, monkeypatch):
    whole = closing.month_end_close(spark, small_dir, f"{scratch}/whole").collect()
    assert all(r.raw_records == r.repeat_records + r.quarantined_records + r.rated_records for r in whole)
    months = [r.m for r in whole]
    late, early = months[len(months) // 2 :], months[: len(months) // 2]
    assert {r.m for r in closing.month_end_close(spark, small_dir, f"{scratch}/parts", late).collect()} == set(late)
    with monkeypatch.context() as patch:
        patch.setattr(closing, "month_accounts", stop)  # after usage and daily usage were written
        with pytest.raises(Stopped):
            closing.month_end_close(spark, small_dir, f"{scratch}/parts", early)
    store = VersionedTables(spark, closing.job_dir(spark, "month_end_close", f"{scratch}/parts", small_dir))
    assert {r.m for r in closing.closed_accounts(store).collect()} == set(late)
    closing.month_end_close(spark, small_dir, f"{scratch}/parts", early)
    again = closing.month_end_close(spark, small_dir, f"{scratch}/parts", late[:1])
    assert same_rows(again.collect(), whole)
    daily = closing.closed_daily_usage(store).selectExpr("sum(records)", "sum(daily_charge)").first()
    assert tuple(daily) == (sum(r.rated_records for r in whole), sum(r.rated_amt for r in whole))


def test_a_month_without_rows_leaves_the_account(spark, small_dir, scratch):
    empty = closing.month_end_close(spark, small_dir, scratch, [dt.date(1999, 1, 1)])
    assert empty.collect() == []
