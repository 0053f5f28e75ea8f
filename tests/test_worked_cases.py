"""Worked cases built in the test: thresholds, edges, nulls and rule branches."""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from meterwise.functions.fingerprint import line_fingerprint
from meterwise.functions.labels import staged
from meterwise.operators.customers import active_customer_months, tenure_expr
from meterwise.operators.sampling import sample_size
from meterwise.operators.tariffs import next_cheaper_plan, plan_catalog, rate_usage
from meterwise.plans.reconciliation import reconcile
from meterwise.sources.schemas import RAW_SCHEMAS

d = dt.date

TARIFFS = [
    (1, "PREPAID_S_Capital", D("159.00"), 250, D("1.500"), D("0.8500"), D("13.0000")),
    (2, "PREPAID_S_Plains", D("149.00"), 250, D("1.500"), D("0.8500"), D("13.0000")),
    (3, "PREPAID_M_Capital", D("319.00"), 600, D("4.000"), D("0.6500"), D("10.5000")),
    (4, "PREPAID_M_Plains", D("299.00"), 600, D("4.000"), D("0.6500"), D("10.5000")),
    (5, "POSTPAID_S", D("219.00"), 400, D("2.000"), D("0.5500"), D("11.0000")),
    (6, "POSTPAID_M", D("399.00"), 900, D("8.000"), D("0.5000"), D("9.0000")),
    (7, "M2M_POOL", D("0.00"), 0, D("0.000"), None, D("4.0000")),
]


@pytest.fixture()
def tariffs(spark):
    return spark.createDataFrame(TARIFFS, RAW_SCHEMAS["tariff_plans"])


def usage_rows(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS["fact_usage"])


def test_rating_rules(spark, tariffs):
    t = spark.createDataFrame([(1, "X", D("159.00"), 1, D("1"), D("0.8500"), D("13.0000"))], RAW_SCHEMAS["tariff_plans"])
    rows = [(1, "C", d(2022, 1, 5), "VOICE", D("3.000"), "X"), (2, "C", d(2022, 1, 5), " data", D("0.200"), "X"),
            (3, "C", d(2022, 1, 5), "SMS", D("2.000"), "X"), (4, "C", d(2022, 1, 5), "MMS", D("1.000"), "X"),
            (5, "C", d(2022, 1, 5), "VOICE", D("3.000"), "Y"), (6, "C", d(2022, 1, 5), "VOICE", None, "X"),
            (7, "C", d(2022, 1, 5), "voice ", D("-1.000"), "X"), (8, "C", d(2022, 1, 5), None, D("1.000"), None)]
    got = {r.usage_id: r.expected_charge for r in rate_usage(usage_rows(spark, rows), t).collect()}
    assert got == {1: D("2.55"), 2: D("2.60"), 3: D("0.84"), 4: D("0.42"), 5: None, 6: None, 7: D("-0.85"), 8: None}


def test_message_rate_rounds_half_even(spark):
    t = spark.createDataFrame([(1, "X", D("1.00"), 1, D("1"), D("0.5500"), D("1.0000")),
                               (2, "Y", D("1.00"), 1, D("1"), D("0.8500"), D("1.0000"))], RAW_SCHEMAS["tariff_plans"])
    got = {r.plan_id: r.per_sms_rate for r in plan_catalog(t).collect()}
    assert got == {"X": D("0.28"), "Y": D("0.42")}


def test_plan_catalog_labels(spark, tariffs):
    got = {r.plan_id: (r.plan_type, r.tier, r.plan_name, r.incl_sms, r.per_sms_rate) for r in plan_catalog(tariffs).collect()}
    assert got["PREPAID_S_Capital"] == ("PREPAID", "S", "Prepaid S", 100, D("0.4200"))
    assert got["POSTPAID_M"] == ("POSTPAID", "M", "Postpaid M", 300, D("0.2500"))
    assert got["M2M_POOL"] == ("M2M", "POOL", "M2m POOL", 0, None)


def test_next_cheaper_plan(spark, tariffs):
    got = {r.plan_id: (r.new_plan_id, r.new_rental) for r in next_cheaper_plan(tariffs).collect()}
    assert got["PREPAID_M_Capital"] == ("PREPAID_M_Plains", D("299.00"))
    assert got["PREPAID_M_Plains"] == ("PREPAID_S_Capital", D("159.00"))
    assert got["PREPAID_S_Plains"] == (None, None)
    assert got["POSTPAID_M"] == ("POSTPAID_S", D("219.00"))
    assert got["M2M_POOL"] == (None, None)


def test_next_cheaper_plan_tie_goes_to_highest_key(spark):
    t = spark.createDataFrame([(1, "A_S_x", D("100.00"), 1, D("1"), D("1"), D("1")),
                               (2, "A_S_y", D("100.00"), 1, D("1"), D("1"), D("1")),
                               (3, "A_M", D("200.00"), 1, D("1"), D("1"), D("1"))], RAW_SCHEMAS["tariff_plans"])
    got = {r.plan_id: r.new_plan_id for r in next_cheaper_plan(t).collect()}
    assert got["A_M"] == "A_S_y"


def cust(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS["dim_customer"])


def test_tenure_examples(spark):
    rows = [(1, "A", "r", "s", d(2021, 11, 1), "P", False, None, 0),
            (2, "B", "r", "s", d(2021, 11, 1), "P", True, d(2022, 2, 1), 0),
            (3, "C", "r", "s", d(2023, 6, 1), "P", False, None, 0),
            (4, "D", "r", "s", None, "P", False, None, 0),
            (5, "E", "r", "s", d(2022, 1, 1), "P", True, None, 0),
            (6, "F", "r", "s", d(2022, 1, 1), "P", False, d(2022, 5, 1), 0)]
    got = {r.customer_id: r.t for r in cust(spark, rows).select("customer_id", tenure_expr().alias("t")).collect()}
    assert got == {"A": 20, "B": 3, "C": 1, "D": None, "E": None, "F": 18}


def test_active_months_examples(spark):
    rows = [(1, "A", "r", "s", d(2021, 11, 1), "P", True, d(2022, 2, 1), 0),
            (2, "B", "r", "s", d(2023, 6, 1), "P", False, None, 0),
            (3, "C", "r", "s", d(2022, 5, 1), "P", True, d(2022, 3, 1), 0),
            (4, "D", "r", "s", None, "P", False, None, 0),
            (5, "E", "r", "s", d(2023, 5, 1), "P", True, d(2023, 9, 1), 0)]
    got = sorted((r.customer_id, r.month_start) for r in active_customer_months(cust(spark, rows)).collect())
    assert got == [("A", d(2022, 1, 1)), ("A", d(2022, 2, 1)), ("B", d(2023, 6, 1)),
                   ("E", d(2023, 5, 1)), ("E", d(2023, 6, 1))]


def test_staging_title_case(spark):
    df = spark.createDataFrame([("  sme  ",), ("CAPITAL",), ("coastal ",), ("two  words",), (None,)], "s string")
    got = [r[0] for r in df.select(staged("s")).collect()]
    assert got == ["Sme", "Capital", "Coastal ", "Two  Words", None]


def test_fingerprint_text(spark):
    df = spark.createDataFrame([("CUST0000000007", d(2022, 3, 1), "RENTAL", "POSTPAID_S", D("219.00")),
                                ("C", d(2022, 3, 1), "USAGE", None, D("0.00")),
                                ("C", d(2022, 3, 1), "USAGE", "P", None)],
                               "customer_id string, bill_month date, charge_type string, plan_id string, billed_amount decimal(12,2)")
    got = [r[0] for r in df.select(line_fingerprint()).collect()]
    texts = ["CUST0000000007|2022-03-01|RENTAL|POSTPAID_S|219.00", "C|2022-03-01|USAGE||0.00", "C|2022-03-01|USAGE|P|"]
    assert got == [hashlib.sha1(t.encode()).hexdigest() for t in texts]


def test_sample_size_rule():
    assert sample_size(10, D("0.015")) == 1
    assert sample_size(1000, D("0.015")) == 15
    assert sample_size(0, D("0.015")) == 0
    assert sample_size(100, 0.29) == 29


RECON_CASES = [
    # name, expected charge, usage line amounts, expected gap, category
    ("exact", D("40.00"), [D("40.00")], D("0.00"), "CLEAN"),
    ("upper", D("40.00"), [D("45.00")], D("5.00"), "CLEAN"),
    ("lower", D("40.00"), [D("35.00")], D("-5.00"), "CLEAN"),
    ("over", D("40.00"), [D("45.01")], D("5.01"), "RATING_VARIANCE"),
    ("under", D("40.00"), [D("34.99")], D("-5.01"), "UNBILLED_USAGE_LEAKAGE"),
    ("dup", D("2.00"), [D("2.00"), D("2.00")], D("2.00"), "OVER_BILLING_DUPLICATE"),
    ("dupzero", D("40.00"), [D("40.00"), D("0.00")], D("0.00"), "CLEAN"),
    ("nobill", D("40.00"), [], D("-40.00"), "UNBILLED_USAGE_LEAKAGE"),
]


def test_reconciliation_cases(spark):
    usage, bills = [], []
    bid = 0
    for i, (name, amount, lines, _, _) in enumerate(RECON_CASES):
        usage.append((i, name, d(2022, 1, 10), "VOICE", amount, "P"))
        bid += 1
        bills.append((bid, name, d(2022, 1, 1), "RENTAL", "P", D("149.00"), f"r{name}"))
        for amt in lines:
            bid += 1
            bills.append((bid, name, d(2022, 1, 1), " usage", "P", amt, f"h{name}"))
    t = spark.createDataFrame([(1, "P", D("149.00"), 1, D("1"), D("1.0000"), D("1.0000"))], RAW_SCHEMAS["tariff_plans"])
    rated = rate_usage(usage_rows(spark, usage), t)
    out = {r.customer_id: (r.gap, r.leakage_category)
           for r in reconcile(rated, spark.createDataFrame(bills, RAW_SCHEMAS["fact_billing"])).collect()}
    assert out == {name: (gap, cat) for name, _, _, gap, cat in RECON_CASES}


RULE_CASES = [
    # p, complaints, monitor action, risk tier, priority, offer start, channel start
    (0.80, 2, "CRITICAL", "CRITICAL", 1, "Immediate callback", "Retention specialist"),
    (0.80, 1, "CRITICAL", "CRITICAL", 1, "Priority callback", "Retention specialist"),
    (0.50, 3, "HIGH", "HIGH", 2, "Escalated case review", "Senior CSR"),
    (0.50, 2, "HIGH", "HIGH", 3, "Proactive outreach", "Senior CSR"),
    (0.30, 2, "MEDIUM", "MEDIUM", 4, "Automated apology", "Automated"),
    (0.30, 0, "MEDIUM", "MEDIUM", 4, "Personalized email", "Automated"),
    (0.29, 2, "WATCH", "MEDIUM", 4, "Automated apology", "Automated"),
]


def test_month_alignment_regression(spark):
    from meterwise.plans.billing import gate_checks
    bills = spark.createDataFrame([(1, "A", d(2022, 1, 15), "RENTAL", "P", D("1.00"), "h")], RAW_SCHEMAS["fact_billing"])
    usage = spark.createDataFrame([], RAW_SCHEMAS["fact_usage"]).withColumn("expected_charge", F.lit(None).cast("decimal(12,2)"))
    ledger = spark.createDataFrame([], RAW_SCHEMAS["anomaly_ledger"])
    checks = {r.check_name: r.passed for r in gate_checks(usage, bills, bills, ledger).collect()}
    assert checks["month_alignment"] is False
    assert checks["ledger_tieout"] is False and checks["usage_tieout"] is False  # sums over nothing


def test_rolling_rows_and_days(spark):
    from meterwise.operators.usage import rolling_by_days, rolling_by_rows
    daily = spark.createDataFrame([("A", d(2022, 1, 1), D("1.00")), ("A", d(2022, 3, 31), D("2.00")),
                                   ("A", d(2022, 4, 1), D("4.00")), ("A", d(2022, 4, 2), None),
                                   ("B", d(2022, 4, 1), None)],
                                  "customer_id string, usage_date date, daily_charge decimal(22,2)")
    key = lambda df: {(r.customer_id, r.usage_date): r.rolling_90d_charge for r in df.collect()}
    assert key(rolling_by_rows(daily)) == {("A", d(2022, 1, 1)): D("1.00"), ("A", d(2022, 3, 31)): D("3.00"),
                                           ("A", d(2022, 4, 1)): D("7.00"), ("A", d(2022, 4, 2)): D("7.00"),
                                           ("B", d(2022, 4, 1)): None}
    assert key(rolling_by_rows(daily, 2))[("A", d(2022, 4, 1))] == D("6.00")
    assert key(rolling_by_days(daily))[("A", d(2022, 4, 1))] == D("6.00")
    assert key(rolling_by_days(daily))[("A", d(2022, 3, 31))] == D("3.00")


def test_mom_drop_example(spark, tmp_path):
    from meterwise.plans.assurance import mom_revenue_drop
    rows = [(1, "A", d(2022, 1, 1), "RENTAL", "P", D("100.00"), "h1"), (2, "A", d(2022, 2, 1), "RENTAL", "P", D("70.00"), "h2"),
            (3, "A", d(2022, 5, 1), "RENTAL", "P", D("48.99"), "h3"), (4, "B", d(2022, 1, 1), "RENTAL", "P", None, "h4"),
            (5, "B", d(2022, 2, 1), "RENTAL", "P", D("1.00"), "h5")]
    folder = str(tmp_path)
    spark.createDataFrame(rows, RAW_SCHEMAS["fact_billing"]).write.parquet(f"{folder}/fact_billing")
    got = [(r.customer_id, r.bill_month, r.mom_delta) for r in mom_revenue_drop(spark, folder).collect()]
    assert got == [("A", d(2022, 5, 1), D("-21.01"))]


def test_literal_reconciliation_options(spark):
    t = spark.createDataFrame([(1, "P", D("149.00"), 1, D("1"), D("1.0000"), D("1.0000"))], RAW_SCHEMAS["tariff_plans"])
    usage = rate_usage(usage_rows(spark, [(1, "A", d(2022, 1, 3), "VOICE", D("40.000"), "P"),
                                          (2, "B", d(2022, 1, 3), "VOICE", D("40.000"), "P")]), t)
    bills = spark.createDataFrame([(1, "A", d(2022, 1, 1), "RENTAL", "P", D("149.00"), "r"),
                                   (2, "A", d(2022, 1, 1), "USAGE", "P", D("40.00"), "u")], RAW_SCHEMAS["fact_billing"])
    literal = {r.customer_id: r.leakage_category
               for r in reconcile(usage, bills, charge_type=None, missing_as_zero=False).collect()}
    assert literal == {"A": "RATING_VARIANCE", "B": "RATING_VARIANCE"}


def test_usage_lines_with_only_null_amounts_keep_a_null_bill(spark):
    t = spark.createDataFrame([(1, "P", D("149.00"), 1, D("1"), D("1.0000"), D("1.0000"))], RAW_SCHEMAS["tariff_plans"])
    usage = rate_usage(usage_rows(spark, [(1, "A", d(2022, 1, 3), "VOICE", D("40.000"), "P"),
                                          (2, "B", d(2022, 1, 3), "VOICE", D("40.000"), "P")]), t)
    bills = spark.createDataFrame([(1, "A", d(2022, 1, 1), "USAGE", "P", None, "u")], RAW_SCHEMAS["fact_billing"])
    got = {r.customer_id: (r.billed_amt, r.leakage_category) for r in reconcile(usage, bills).collect()}
    assert got == {"A": (None, "RATING_VARIANCE"), "B": (D("0.00"), "UNBILLED_USAGE_LEAKAGE")}
