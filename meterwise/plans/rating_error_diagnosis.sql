-- Wrongly rated customer-months with the tariff whose rates come closest to the billed amount.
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
sums AS (
    SELECT plan_key, plan_id, (10000 * (coalesce(per_min_rate, 0) + coalesce(per_gb_rate, 0) + coalesce(round_even(per_min_rate * 0.5, 2), 0)))::HUGEINT AS s
    FROM tariff_plans
),
options AS (
    SELECT r.customer_id, r.m, b.plan_id AS base_plan_id, expected_amt, billed_amt, t.plan_id AS likely_plan_id, t.plan_key, b.s AS own,
           (100 * expected_amt)::HUGEINT * t.s AS amount, abs((100 * expected_amt)::HUGEINT * t.s - (100 * billed_amt)::HUGEINT * b.s) AS off
    FROM recon r JOIN (SELECT customer_id, arg_min(base_plan_id, customer_key) AS base_plan_id
                       FROM (SELECT customer_id, customer_key, coalesce(base_plan_id, '') AS base_plan_id FROM dim_customer) GROUP BY 1) c USING (customer_id)
    JOIN sums b ON c.base_plan_id = b.plan_id AND b.s > 0 JOIN sums t ON t.s <> b.s
    WHERE abs(gap) > 5 AND dup_lines = 0 AND billed_amt > 0
),
best AS (SELECT *, abs(amount) // own AS q, 2 * (abs(amount) % own) AS rest FROM options
         QUALIFY row_number() OVER (PARTITION BY customer_id, m ORDER BY off, plan_key) = 1)
SELECT customer_id, m, base_plan_id, expected_amt, billed_amt, likely_plan_id,
       (sign(amount) * (q + (rest > own OR (rest = own AND q % 2 = 1))::INT)::DECIMAL(20, 0) / 100)::DECIMAL(22, 2) AS explained_amt,
       (billed_amt - explained_amt)::DECIMAL(23, 2) AS unexplained_amt
FROM best
