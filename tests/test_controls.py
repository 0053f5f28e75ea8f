"""Fault planting: exact sample sizes, a ledger that explains every cent, and stacked faults."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from meterwise.operators.sampling import sample_size
from meterwise.plans.billing import plant_faults, run_bills
from meterwise.sources.raw import RawTables


@pytest.fixture(scope="module")
def planted(spark, data_root):
    folder = f"{data_root}/sf0.001"
    raw = RawTables(spark, folder)
    clean = run_bills(spark, folder).cache()
    final, ledger = plant_faults(clean, raw.customers, raw.tariffs, seed=42)
    return clean, final.cache(), ledger.cache(), raw


def total(df, col):
    return df.agg(F.sum(col)).first()[0] or D("0")


def test_ledger_explains_every_cent(planted):
    clean, final, ledger, _ = planted
    assert total(final, "billed_amount") - total(clean, "billed_amount") == total(ledger, "amount_impact")


def test_fault_counts_follow_rates(planted):
    clean, final, ledger, raw = planted
    counts = dict(ledger.groupBy("anomaly_type").count().collect())
    usage_lines = clean.where("charge_type = 'USAGE'").count()
    assert counts["OVER_BILLING_DUPLICATE"] == sample_size(usage_lines, D("0.015"))
    dup_total = usage_lines + counts["OVER_BILLING_DUPLICATE"]
    assert counts["UNBILLED_USAGE_LEAKAGE"] == sample_size(dup_total, D("0.02"))
    assert counts["RATING_ERROR"] == sample_size(dup_total, D("0.01"))
    assert final.count() == clean.count() + counts["OVER_BILLING_DUPLICATE"]
    ids = [r[0] for r in ledger.select("ledger_id").collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))


def test_duplicates_keep_the_fingerprint_and_downgrades_are_cheaper(planted):
    clean, final, ledger, _ = planted
    dups = ledger.where("anomaly_type = 'OVER_BILLING_DUPLICATE'").select("bill_id")
    originals = clean.join(dups, "bill_id", "left_semi").select("bill_line_hash")
    copies = final.join(originals, "bill_line_hash", "left_semi").groupBy("bill_line_hash").count()
    assert copies.where("count < 2").count() == 0
    assert ledger.where("anomaly_type = 'PRE_CHURN_DOWNGRADE' and amount_impact >= 0").count() == 0
    assert final.agg(F.max("bill_id")).first()[0] == final.count()


def test_exact_usage_line_sample_on_real_bills(spark, data_root):
    from meterwise.plans.billing import exact_usage_line_sample
    folder = f"{data_root}/sf0.01"
    bills = RawTables(spark, folder).billing
    n = bills.where(F.upper(F.trim("charge_type")) == "USAGE").count()
    first = exact_usage_line_sample(spark, folder, seed=11)
    rows = sorted(map(tuple, first.collect()), key=str)
    assert len(rows) == sample_size(n, D("0.015"))
    again = sorted(map(tuple, exact_usage_line_sample(spark, folder, seed=11).collect()), key=str)
    assert rows == again
    assert first.join(bills, first.columns, "left_anti").count() == 0
