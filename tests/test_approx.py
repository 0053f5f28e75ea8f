"""Approximate dashboards stay within their stated error bounds against brute-force answers."""

from __future__ import annotations

import bisect

import duckdb
import pytest

from meterwise.plans import trends


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_active_customers_within_two_percent(spark, folder):
    got = {r.month_start: (r.records, r.active_customers) for r in trends.approx_active_customers_by_month(spark, folder).collect()}
    want = duckdb.sql(f"""SELECT date_trunc('month', usage_date)::DATE, count(*), count(DISTINCT customer_id)
                          FROM read_parquet('{folder}/fact_usage.parquet') GROUP BY ALL""").fetchall()
    assert set(got) == {m for m, _, _ in want}
    for m, records, distinct in want:
        assert got[m][0] == records
        if distinct < 1000:
            assert got[m][1] == distinct
        assert abs(got[m][1] - distinct) <= 0.02 * distinct


def test_top_usage_customers_bounds(spark, folder):
    got = trends.approx_top_usage_customers(spark, folder).collect()
    counts = dict(duckdb.sql(f"SELECT customer_id, count(*) FROM read_parquet('{folder}/fact_usage.parquet') GROUP BY ALL").fetchall())
    n = sum(counts.values())
    names = {r.customer_id for r in got}
    assert len(got) <= 20
    assert all(c in names for c, k in counts.items() if k >= 0.01 * n)
    assert all(abs(r.estimated_records - counts[r.customer_id]) <= 0.001 * n for r in got)
    assert [r.estimated_records for r in got] == sorted((r.estimated_records for r in got), reverse=True)


def test_daily_charge_quantile_ranks(spark, folder):
    got = trends.approx_daily_charge_quantiles(spark, folder).collect()
    sql = f"""
    WITH rated AS (
        SELECT u.customer_id, u.usage_date,
               round_even(u.units * CASE upper(trim(u.event_type, ' ')) WHEN 'VOICE' THEN t.per_min_rate
                   WHEN 'DATA' THEN t.per_gb_rate ELSE round_even(t.per_min_rate * 0.5, 2) END, 2) AS c
        FROM read_parquet('{folder}/fact_usage.parquet') u
        LEFT JOIN read_parquet('{folder}/tariff_plans.parquet') t ON u.plan_id = t.plan_id),
    cust AS (SELECT DISTINCT customer_id,
                    array_to_string(list_transform(string_split(trim(segment, ' '), ' '),
                                    lambda w: upper(w[1]) || lower(w[2:])), ' ') AS segment
             FROM read_parquet('{folder}/dim_customer.parquet'))
    SELECT segment, list(d ORDER BY d) FROM (
        SELECT r.customer_id, r.usage_date, sum(c) AS d FROM rated r
        WHERE r.customer_id IN (SELECT customer_id FROM cust) GROUP BY ALL) x
    JOIN cust USING (customer_id) WHERE d IS NOT NULL GROUP BY ALL"""
    values = {seg: [float(v) for v in vals] for seg, vals in duckdb.sql(sql).fetchall()}
    assert {r.segment for r in got} == set(values)
    for r in got:
        vals = values[r.segment]
        n = len(vals)
        assert r.days == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = bisect.bisect_left(vals, float(est)), bisect.bisect_right(vals, float(est))
            assert lo <= q * n + 0.01 * n and hi >= q * n - 0.01 * n
