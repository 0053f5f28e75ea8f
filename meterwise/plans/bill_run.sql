-- Clean bill lines: a rental and a usage line per customer-month with usage, numbered.
WITH rated AS (
    SELECT u.*,
           CAST(round_even(u.units * CASE upper(trim(u.event_type, ' '))
                    WHEN 'VOICE' THEN t.per_min_rate
                    WHEN 'DATA' THEN t.per_gb_rate
                    ELSE round_even(t.per_min_rate * 0.5, 2) END, 2) AS DECIMAL(12, 2)) AS expected_charge
    FROM fact_usage u
    LEFT JOIN tariff_plans t ON u.plan_id = t.plan_id
),
cust AS (SELECT DISTINCT * FROM dim_customer),
monthly AS (
    SELECT customer_id, date_trunc('month', usage_date)::DATE AS m, sum(expected_charge) AS amt FROM rated GROUP BY ALL
),
base AS (
    SELECT mo.customer_id, mo.m, mo.amt, c.base_plan_id, t.monthly_rental
    FROM monthly mo LEFT JOIN (SELECT DISTINCT customer_id, base_plan_id FROM cust) c ON mo.customer_id = c.customer_id
    LEFT JOIN tariff_plans t ON c.base_plan_id = t.plan_id
),
lines AS (
    SELECT 0 AS kind, customer_id, m AS bill_month, 'RENTAL' AS charge_type, base_plan_id AS plan_id,
           CAST(monthly_rental AS DECIMAL(12, 2)) AS billed_amount FROM base
    UNION ALL
    SELECT 1, customer_id, m, 'USAGE', base_plan_id, CAST(amt AS DECIMAL(12, 2)) FROM base WHERE amt > 0
)
SELECT row_number() OVER (ORDER BY kind, customer_id, bill_month) AS bill_id, customer_id, bill_month, charge_type,
       plan_id, billed_amount,
       sha1(concat_ws('|', coalesce(customer_id, ''), coalesce(strftime(bill_month, '%Y-%m-%d'), ''),
                      coalesce(charge_type, ''), coalesce(plan_id, ''), coalesce(CAST(billed_amount AS VARCHAR), ''))) AS bill_line_hash
FROM lines
