-- Reconciliation categories matched against planted USAGE faults per customer-month.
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
faults AS (
    SELECT customer_id, date_trunc('month', bill_month)::DATE AS m, anomaly_type, sum(amount_impact) AS impact
    FROM anomaly_ledger WHERE upper(trim(charge_type, ' ')) = 'USAGE' GROUP BY ALL
)
SELECT coalesce(f.anomaly_type, 'NONE') AS anomaly_type, coalesce(r.leakage_category, 'NOT_CLASSIFIED') AS leakage_category,
       count(*) AS months, CAST(sum(coalesce(f.impact, 0)) AS DECIMAL(22, 2)) AS impact
FROM recon r FULL OUTER JOIN faults f ON r.customer_id = f.customer_id AND r.m = f.m
GROUP BY ALL
