"""Clean bills, the tolerance curve and plan advice, on worked cases and against plain counting."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from meterwise.plans import advice, review
from meterwise.plans.reconciliation import reconciliation_frame
from meterwise.sources.raw import RawTables
from meterwise.sources.schemas import RAW_SCHEMAS

from .test_recovery_diagnosis import customer, tables
from .test_worked_cases import TARIFFS

MARCH = dt.date(2022, 3, 1)


def test_faults_are_taken_out_of_bills(spark, scratch):
    line = lambda i, who, kind, plan, amount, name: (i, who, MARCH, kind, plan, amount, name)
    bills = [line(1, "A", "USAGE", "P", D("0.00"), "x"), line(5, "A", "USAGE", "P", D("12.00"), "x"), line(6, "A", "USAGE", "P", D("12.00"), "x"),
             line(2, "A", " rental", "LOW", D("50.00"), "r"), line(3, "A", "RENTAL", "P", D("70.00"), "s"), line(4, "B", "RENTAL", "P", None, "t"),
             line(4, "B", "RENTAL", "P", None, "t")]
    fault = lambda i, bill, who, kind, impact: (i, bill, who, dt.date(2022, 3, 9), "USAGE", kind, impact, "made up")
    ledger = [fault(1, 1, "A", "OVER_BILLING_DUPLICATE", D("12.00")), fault(2, 1, "A", "UNBILLED_USAGE", D("-12.00")),
              fault(3, 99, "A", "PRE_CHURN_DOWNGRADE", D("-20.00")), fault(4, 77, "A", "UNBILLED_USAGE", D("-1.00")),
              fault(5, None, "C", "PRE_CHURN_DOWNGRADE", D("-2.00"))]
    folder = tables(spark, scratch, fact_billing=bills, anomaly_ledger=ledger, dim_customer=[customer(1, "A", "HIGH")])
    got = {r.bill_id: (r.plan_id, r.clean_amount, r.faults) for r in review.clean_bill_recovery(spark, folder, f"{scratch}/out").collect()}
    assert got == {1: ("P", D("12.00"), 2), 6: ("P", D("12.00"), 0), 2: ("HIGH", D("70.00"), 1), 3: ("P", D("70.00"), 0), 4: ("P", None, 0)}
    unmatched = spark.read.parquet(f"{scratch}/out/clean_bill_recovery/unmatched_faults")
    assert sorted(r.ledger_id for r in unmatched.collect()) == [4, 5]


def test_tolerance_curve_equals_counting_for_each_tolerance(spark, small_dir):
    recon, ledger = reconciliation_frame(spark, small_dir).cache(), RawTables(spark, small_dir).ledger
    faulted = {(r.customer_id, r.bill_month.replace(day=1)) for r in ledger.where("charge_type = 'USAGE'").collect()}
    rows = [(r.gap, r.dup_lines > 0 and (r.gap or 0) > 0, (r.customer_id, r.m) in faulted) for r in recon.collect()]
    got = {r.tolerance: r for r in review.tolerance_curve(recon, ledger).collect()}
    assert set(got) == {abs(g) for g, _, _ in rows if g is not None}
    for tolerance in sorted(got)[:: max(1, len(got) // 40)] + [max(got)]:
        flagged = [hit for gap, always, hit in rows if gap is None or always or abs(gap) > tolerance]
        r = got[tolerance]
        assert (r.flagged, r.found, r.precision) == (len(flagged), sum(flagged), sum(flagged) / len(flagged) if flagged else None)
        assert r.recall == sum(flagged) / sum(hit for _, _, hit in rows)


def test_tolerance_curve_of_three_gaps(spark):
    recon = spark.createDataFrame([("a", MARCH, D("-8.00"), 0), ("b", MARCH, D("3.00"), 0), ("c", MARCH, D("0.00"), 0)],
                                  "customer_id string, m date, gap decimal(23,2), dup_lines long")
    ledger = spark.createDataFrame([(1, 1, "a", MARCH, "USAGE", "UNBILLED_USAGE", D("-8.00"), None)], RAW_SCHEMAS["anomaly_ledger"])
    got = {r.tolerance: tuple(r)[1:] for r in review.tolerance_curve(recon, ledger).collect()}
    assert got == {D("0.00"): (2, 1, 0.5, 1.0), D("3.00"): (1, 1, 1.0, 1.0), D("8.00"): (0, 0, None, 0.0)}
    assert review.tolerance_curve(recon.limit(0), ledger).count() == 0


def test_cheapest_comparable_plan(spark, scratch):
    day = dt.date(2022, 3, 5)
    usage = [(1, "A", day, "VOICE", D("10"), "POSTPAID_M"), (2, "B", day, "DATA", None, None), (3, "C", day, "VOICE", D("1"), "X"),
             (4, "D", day, "VOICE", D("4000"), "X"), (5, "E", day, "VOICE", D("1"), "POSTPAID_S")]
    people = [customer(1, "A", "POSTPAID_M"), customer(2, "B", "PREPAID_M_Plains"), customer(3, "C", "GONE"), customer(4, "D", "POSTPAID_S"),
              customer(6, "F", "POSTPAID_S"), (5, "E", "Plains", "Sme", day, "POSTPAID_S", True, day, 0)]
    folder = tables(spark, scratch, tariff_plans=TARIFFS, fact_usage=usage, dim_customer=people + people[:1])
    got = {r.customer_id: tuple(r)[1:] for r in advice.plan_optimization(spark, folder).collect()}
    assert got == {"A": ("POSTPAID_M", D("404.00"), "POSTPAID_S", D("224.50"), D("179.50")),
                   "B": ("PREPAID_M_Plains", D("299.00"), "PREPAID_S_Plains", D("149.00"), D("150.00")),
                   "D": ("POSTPAID_S", D("2419.00"), "POSTPAID_M", D("2399.00"), D("20.00"))}


def test_clean_bills_of_the_tables_add_up(spark, odd_dir):
    lines, ledger = review.one_line_per_bill(RawTables(spark, odd_dir).billing), RawTables(spark, odd_dir).ledger
    faults = review.faults_by_line(lines, ledger)
    assert faults.count() == ledger.count()
    clean = review.recover_clean_bills(lines, faults, RawTables(spark, odd_dir).customers)
    assert clean.count() == clean.select("bill_id").distinct().count() <= lines.count()
    assert clean.where(F.col("faults") == 0).where("not clean_amount <=> billed_amount").count() == 0
