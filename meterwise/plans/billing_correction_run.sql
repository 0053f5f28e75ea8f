-- One line for each customer-month whose usage lines differ from what its usage costs by more than 5.00.
WITH recovery AS (
    WITH ids AS (SELECT DISTINCT customer_id FROM dim_customer WHERE customer_id IS NOT NULL),
    near_ids AS (SELECT upper(trim(customer_id, ' ')) AS k, min(customer_id) AS id FROM ids GROUP BY 1 HAVING count(*) = 1),
    near_plans AS (SELECT upper(trim(plan_id, ' ')) AS k, min(plan_id) AS id FROM tariff_plans GROUP BY 1 HAVING count(*) = 1),
    bases AS (SELECT customer_id, min(base_plan_id) AS base_plan_id FROM dim_customer GROUP BY 1),
    orphans AS (
        SELECT DISTINCT * FROM fact_usage
        WHERE customer_id NOT IN (SELECT customer_id FROM ids)
           OR plan_id IS NULL OR plan_id NOT IN (SELECT plan_id FROM tariff_plans)
    ),
    fixed AS (
        SELECT o.*, coalesce(i.customer_id, n.id) AS fixed_customer_id, coalesce(t.plan_id, p.id) AS typed_plan
        FROM orphans o LEFT JOIN ids i ON o.customer_id = i.customer_id LEFT JOIN near_ids n ON upper(trim(o.customer_id, ' ')) = n.k
        LEFT JOIN tariff_plans t ON o.plan_id = t.plan_id LEFT JOIN near_plans p ON upper(trim(o.plan_id, ' ')) = p.k
    ),
    planned AS (
        SELECT f.*, CASE WHEN f.plan_id IS NOT NULL THEN typed_plan ELSE t.plan_id END AS fixed_plan_id
        FROM fixed f LEFT JOIN bases b ON f.fixed_customer_id = b.customer_id LEFT JOIN tariff_plans t ON b.base_plan_id = t.plan_id
    )
    SELECT usage_id, customer_id, p.plan_id, fixed_customer_id, fixed_plan_id,
           fixed_customer_id IS NOT NULL AND fixed_plan_id IS NOT NULL AND usage_date BETWEEN DATE '2022-01-01' AND DATE '2023-06-30'
             AND coalesce(units >= 0, false) AS recovered,
           CASE WHEN recovered THEN CAST(round_even(units * CASE upper(trim(event_type, ' '))
                        WHEN 'VOICE' THEN t.per_min_rate
                        WHEN 'DATA' THEN t.per_gb_rate
                        ELSE round_even(t.per_min_rate * 0.5, 2) END, 2) AS DECIMAL(12, 2)) END AS expected_charge
    FROM planned p LEFT JOIN tariff_plans t ON p.fixed_plan_id = t.plan_id
), rated AS (
    SELECT DISTINCT u.usage_id, u.customer_id, u.usage_date,
           CAST(round_even(u.units * CASE upper(trim(u.event_type, ' '))
                    WHEN 'VOICE' THEN t.per_min_rate
                    WHEN 'DATA' THEN t.per_gb_rate
                    ELSE round_even(t.per_min_rate * 0.5, 2) END, 2) AS DECIMAL(12, 2)) AS charge
    FROM fact_usage u LEFT JOIN tariff_plans t ON u.plan_id = t.plan_id
), owed AS (
    SELECT CASE WHEN r.recovered THEN fixed_customer_id ELSE u.customer_id END AS customer_id, date_trunc('month', usage_date)::DATE AS m,
           sum(CASE WHEN r.recovered THEN r.expected_charge ELSE charge END) AS expected
    FROM rated u LEFT JOIN recovery r USING (usage_id) GROUP BY 1, 2
), billed AS (
    SELECT customer_id, date_trunc('month', bill_month)::DATE AS m, sum(billed_amount) AS billed
    FROM (SELECT DISTINCT bill_id, customer_id, bill_month, billed_amount FROM fact_billing WHERE upper(trim(charge_type, ' ')) = 'USAGE')
    GROUP BY 1, 2
), lines AS (
    SELECT customer_id, m, (coalesce(expected, 0) - coalesce(billed, 0))::DECIMAL(12, 2) AS amount, arg_min(base_plan_id, customer_key) AS plan_id
    FROM owed FULL JOIN billed USING (customer_id, m) JOIN (SELECT DISTINCT customer_id, customer_key, coalesce(base_plan_id, '') AS base_plan_id FROM dim_customer) USING (customer_id)
    WHERE m BETWEEN DATE '2022-01-01' AND DATE '2023-06-30' GROUP BY ALL HAVING abs(amount) > 5
)
SELECT (SELECT max(bill_id) FROM fact_billing) + row_number() OVER (ORDER BY customer_id, m) AS bill_id, customer_id, m AS bill_month,
       'USAGE' AS charge_type, nullif(plan_id, '') AS plan_id, amount AS billed_amount,
       sha1(concat_ws('|', customer_id, strftime(m, '%Y-%m-%d'), 'USAGE', plan_id, CAST(amount AS VARCHAR))) AS bill_line_hash
FROM lines
