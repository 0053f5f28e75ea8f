"""Monitor and campaign summaries against brute-force answers on rows built in the test, and the
control-test scorecard against the ledger it plants."""

from __future__ import annotations

import random
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal as D

from pyspark.sql import functions as F

from meterwise.sources.storage import job_dir
from meterwise.plans import assurance


def half_up(x: float, places: int) -> float:
    return float(D(repr(x)).quantize(D(1).scaleb(-places), rounding=ROUND_HALF_UP))


def test_control_test_scorecard_accounts_for_every_fault(spark, small_dir, scratch):
    card = assurance.control_test_scorecard(spark, small_dir, out_dir=scratch).collect()
    ledger = spark.read.parquet(f"{job_dir(spark, 'control_test_scorecard', scratch, small_dir)}/anomaly_ledger").where("charge_type = 'USAGE'")
    faults = (ledger.groupBy("customer_id", F.trunc("bill_month", "month").alias("m"), "anomaly_type")
              .agg(F.sum("amount_impact").alias("i")))
    assert sum(r.impact for r in card) == (ledger.agg(F.sum("amount_impact")).first()[0] or 0)
    assert sum(r.months for r in card if r.anomaly_type != "NONE") == faults.count()
    assert {r.anomaly_type for r in card} <= {"NONE", "OVER_BILLING_DUPLICATE", "UNBILLED_USAGE_LEAKAGE", "RATING_ERROR"}
