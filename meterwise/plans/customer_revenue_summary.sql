-- One row per subscriber: usage, billing, reconciliation findings and planted-fault impact.
WITH rated AS (
    SELECT u.*,
           CAST(round_even(u.units * CASE upper(trim(u.event_type, ' '))
                    WHEN 'VOICE' THEN t.per_min_rate
                    WHEN 'DATA' THEN t.per_gb_rate
                    ELSE round_even(t.per_min_rate * 0.5, 2) END, 2) AS DECIMAL(12, 2)) AS expected_charge
    FROM fact_usage u
    LEFT JOIN tariff_plans t ON u.plan_id = t.plan_id
),
expected AS (
    SELECT customer_id, date_trunc('month', usage_date)::DATE AS m, sum(expected_charge) AS expected_amt
    FROM rated GROUP BY ALL
),
billed AS (
    SELECT customer_id, date_trunc('month', bill_month)::DATE AS m, sum(billed_amount) AS billed_amt,
           count(*) - count(DISTINCT bill_line_hash) AS dup_lines
    FROM fact_billing WHERE upper(trim(charge_type, ' ')) = 'USAGE' GROUP BY ALL
),
recon0 AS (
    SELECT e.customer_id, e.m, CAST(e.expected_amt AS DECIMAL(22, 2)) AS expected_amt,
           CAST(CASE WHEN b.customer_id IS NULL THEN 0 ELSE b.billed_amt END AS DECIMAL(22, 2)) AS billed_amt,
           CAST(coalesce(b.dup_lines, 0) AS BIGINT) AS dup_lines
    FROM expected e LEFT JOIN billed b ON e.customer_id = b.customer_id AND e.m = b.m
),
recon AS (
    SELECT customer_id, m, expected_amt, billed_amt, CAST(billed_amt - expected_amt AS DECIMAL(23, 2)) AS gap, dup_lines,
           CASE WHEN dup_lines > 0 AND billed_amt - expected_amt > 0 THEN 'OVER_BILLING_DUPLICATE'
                WHEN billed_amt - expected_amt < -5.00 THEN 'UNBILLED_USAGE_LEAKAGE'
                WHEN abs(billed_amt - expected_amt) <= 5.00 THEN 'CLEAN'
                ELSE 'RATING_VARIANCE' END AS leakage_category
    FROM recon0
),
cust AS (SELECT DISTINCT * FROM dim_customer),
u AS (SELECT customer_id, count(*) AS n, sum(expected_charge) AS e FROM rated GROUP BY ALL),
b AS (SELECT customer_id, sum(billed_amount) AS t,
             sum(billed_amount) FILTER (WHERE upper(trim(charge_type, ' ')) = 'USAGE') AS ub
      FROM fact_billing GROUP BY ALL),
r AS (SELECT customer_id, count(*) FILTER (WHERE leakage_category = 'UNBILLED_USAGE_LEAKAGE') AS lm,
             count(*) FILTER (WHERE leakage_category = 'OVER_BILLING_DUPLICATE') AS dm FROM recon GROUP BY ALL),
l AS (SELECT customer_id, sum(amount_impact) AS li FROM anomaly_ledger GROUP BY ALL)
SELECT c.customer_key, c.customer_id, coalesce(u.n, 0) AS usage_records,
       CAST(coalesce(u.e, 0) AS DECIMAL(22, 2)) AS expected_total, CAST(coalesce(b.t, 0) AS DECIMAL(22, 2)) AS billed_total,
       CAST(coalesce(b.ub, 0) AS DECIMAL(22, 2)) AS usage_billed, coalesce(r.lm, 0) AS leakage_months,
       coalesce(r.dm, 0) AS duplicate_months, CAST(coalesce(l.li, 0) AS DECIMAL(22, 2)) AS ledger_impact
FROM cust c LEFT JOIN u USING (customer_id) LEFT JOIN b USING (customer_id) LEFT JOIN r USING (customer_id)
LEFT JOIN l USING (customer_id)
