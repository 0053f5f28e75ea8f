"""Usage beyond the plan's allowances, on worked cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from meterwise.operators.tariffs import plan_catalog
from meterwise.plans.allowances import allowance_overage, usage_allowance_overage
from meterwise.sources.schemas import RAW_SCHEMAS


def test_units_beyond_the_allowance_are_priced(spark):
    day = dt.date(2022, 3, 5)
    usage = [(1, "A", day, " voice", D("300"), "X"), (2, "A", day, "VOICE", D("200"), None), (3, "A", day, "DATA", D("1.5"), "X"),
             (4, "A", day, "MMS", None, "X"), (5, "B", day, None, D("101"), "X"), (6, "C", day, "VOICE", D("9"), "X"), (7, None, day, "DATA", D("9"), "X")]
    tariffs = [(1, "POSTPAID_S", D("10.00"), 450, D("1.000"), D("0.7000"), D("3.0000"))]
    customers = spark.createDataFrame([("A", "POSTPAID_S"), ("B", "POSTPAID_S"), ("C", "GONE")], "customer_id string, base_plan_id string")
    got = allowance_overage(spark.createDataFrame(usage, RAW_SCHEMAS["fact_usage"]), customers,
                            plan_catalog(spark.createDataFrame(tariffs, RAW_SCHEMAS["tariff_plans"])))
    month = dt.date(2022, 3, 1)
    assert sorted(map(tuple, got.collect())) == [
        ("A", month, "POSTPAID_S", D("50.000"), D("0.500"), D("0.000"), D("36.50")),
        ("B", month, "POSTPAID_S", D("0.000"), D("0.000"), D("1.000"), D("0.35"))]


def test_bills_are_compared_with_both_amounts(spark, small_dir):
    rows = usage_allowance_overage(spark, small_dir).collect()
    assert len({(r.customer_id, r.m) for r in rows}) == len(rows) > 0
    for r in rows:
        near = [x is not None and r.billed_amt is not None and abs(r.billed_amt - x) <= 5 for x in (r.overage_charge, r.expected_amt)]
        assert r.charge_basis == {(1, 1): "EITHER", (1, 0): "OVERAGE", (0, 1): "FULL", (0, 0): "NEITHER"}[tuple(map(int, near))]
