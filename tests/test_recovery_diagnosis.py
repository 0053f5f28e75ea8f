"""Recovered usage, billing corrections, diagnosed rating errors and date fan-out, on worked cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from meterwise.plans import diagnosis, recovery
from meterwise.sources.raw import RawTables
from meterwise.sources.schemas import RAW_SCHEMAS

from .test_worked_cases import TARIFFS

DAY, MONTH = dt.date(2022, 3, 5), dt.date(2022, 3, 1)


def tables(spark, folder, **rows):
    """Write made-up raw tables; those not given are empty."""
    for name, schema in RAW_SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def customer(key, customer_id, plan):
    return (key, customer_id, "Plains", "Sme", dt.date(2022, 1, 1), plan, False, None, 0)


def test_only_unique_spellings_are_repaired(spark, scratch):
    usage = [(1, "cust1 ", DAY, "VOICE", D("10"), "POSTPAID_S"), (2, "Ann", DAY, "VOICE", D("10"), "POSTPAID_S"),
             (3, " ann", DAY, "VOICE", D("10"), "POSTPAID_S"), (4, "CUST1", DAY, "VOICE", D("10"), None), (5, "CUST1", DAY, "VOICE", D("10"), "postpaid_m "),
             (6, "ANN", DAY, "VOICE", D("10"), None), (7, "cust1", dt.date(2021, 12, 1), "VOICE", D("1"), "POSTPAID_S"),
             (8, "cust1", DAY, "VOICE", D("-1"), "POSTPAID_S"), (9, "CUST1", DAY, "VOICE", D("1"), "POSTPAID_S"), (1, "cust1 ", DAY, "VOICE", D("10"), "POSTPAID_S")]
    people = [customer(1, "CUST1", "POSTPAID_S"), customer(2, "ANN", "GONE"), customer(3, "aNN", "POSTPAID_S")]
    folder = tables(spark, scratch, tariff_plans=TARIFFS, fact_usage=usage, dim_customer=people)
    got = {r.usage_id: tuple(r)[3:] for r in recovery.orphan_usage_recovery(spark, folder).collect()}
    assert got == {
        1: ("CUST1", "POSTPAID_S", True, D("5.50")), 2: (None, "POSTPAID_S", False, None), 3: (None, "POSTPAID_S", False, None),
        4: ("CUST1", "POSTPAID_S", True, D("5.50")), 5: ("CUST1", "POSTPAID_M", True, D("5.00")), 6: ("ANN", None, False, None),
        7: ("CUST1", "POSTPAID_S", False, None), 8: ("CUST1", "POSTPAID_S", False, None)}


def test_corrected_bills_need_no_further_correction(spark, small_dir, scratch):
    first = recovery.billing_correction_run(spark, small_dir, f"{scratch}/out")
    raw = RawTables(spark, small_dir)
    highest = raw.billing.agg({"bill_id": "max"}).first()[0]
    ids = sorted(r.bill_id for r in first.collect())
    assert ids and ids == list(range(highest + 1, highest + 1 + len(ids)))
    again = f"{scratch}/again"
    for name in ("tariff_plans", "dim_customer", "fact_usage", "anomaly_ledger"):
        raw.table(name).write.parquet(f"{again}/{name}.parquet")
    raw.billing.unionByName(first).write.parquet(f"{again}/fact_billing.parquet")
    assert recovery.billing_correction_run(spark, again, f"{scratch}/out2").count() == 0


def test_a_correction_that_does_not_settle_stops_the_run(spark, small_dir, scratch, monkeypatch):
    monkeypatch.setattr(recovery, "line_fingerprint", lambda: recovery.F.lit("x"))
    monkeypatch.setattr(recovery, "sequential_ids", lambda lines, *a, **k: lines.limit(1).withColumn("bill_id", recovery.F.lit(10**9)))
    with pytest.raises(recovery.BillingCorrectionError):
        recovery.billing_correction_run(spark, small_dir, scratch)


def test_the_tariff_applied_by_mistake_is_named(spark):
    tariffs = spark.createDataFrame(TARIFFS + [(8, "POSTPAID_M_Plains", *TARIFFS[5][2:]), (0, "FREE", D("0"), 0, D("0"), D("0"), D("0"))], RAW_SCHEMAS["tariff_plans"])
    people = spark.createDataFrame([customer(1, "A", "POSTPAID_S"), customer(2, "B", "FREE"), customer(3, "C", "NONE")], RAW_SCHEMAS["dim_customer"])
    rate = {"POSTPAID_S": D("11.83"), "POSTPAID_M": D("9.75"), "PREPAID_S_Capital": D("14.27")}  # minute, GB and message rates together
    recon = [("A", dt.date(2022, k, 1), D("100.00"), billed, billed - 100, dups) for k, (billed, dups) in enumerate(
        [(round(100 * rate["POSTPAID_M"] / rate["POSTPAID_S"], 2), 0), (round(100 * rate["PREPAID_S_Capital"] / rate["POSTPAID_S"], 2), 0),
         (D("50.00"), 1), (D("0.00"), 0), (D("104.00"), 0)], 1)]
    recon += [(c, MONTH, D("100.00"), D("50.00"), D("-50.00"), 0) for c in "BC"]
    frame = spark.createDataFrame(recon, "customer_id string, m date, expected_amt decimal(22,2), billed_amt decimal(22,2), gap decimal(23,2), dup_lines long")
    got = {r.m.month: (r.customer_id, r.likely_plan_id, r.unexplained_amt) for r in diagnosis.diagnose_rating_errors(frame, people, tariffs).collect()}
    assert got == {1: ("A", "POSTPAID_M", D("0.00")), 2: ("A", "PREPAID_S_Capital", D("0.00"))}


def test_exact_ratio_rounds_half_even(spark):
    cases = [(5, 2, 2), (7, 2, 4), (-5, 2, -2), (-7, 2, -4), (10**25 + 5, 10, (10**25) // 10), (999_999_999_999_999, 10**15, 1), (8, 3, 3), (0, 3, 0)]
    rows = spark.createDataFrame([(D(a), b, D(want)) for a, b, want in cases], "a decimal(38,0), b long, want decimal(38,0)")
    got = rows.select(diagnosis.half_even_ratio(rows.a, rows.b).cast("decimal(38,0)").alias("got"), "want").collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_bills_matching_several_calendar_days(spark, scratch):
    bills = [(1, "A", dt.date(2022, 2, 1), "USAGE", "X", D("1"), "h"), (2, "A", dt.date(2022, 2, 2), "USAGE", "X", D("1"), "h"),
             (3, "A", dt.date(2023, 7, 1), "USAGE", "X", D("1"), "h"), (4, "A", dt.date(2022, 1, 1), "USAGE", "X", D("1"), "h")]
    folder = tables(spark, scratch, fact_billing=[*bills, bills[0]])
    assert sorted(map(tuple, diagnosis.billing_date_fanout(spark, folder).collect())) == [(1, dt.date(2022, 2, 1), 28), (4, dt.date(2022, 1, 1), 31)]
    assert diagnosis.billing_date_fanout(spark, folder, "date").count() == 0
    with pytest.raises(ValueError):
        diagnosis.billing_date_fanout(spark, folder, "quarter")
