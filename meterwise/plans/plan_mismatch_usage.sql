-- Usage reported under a plan other than the subscriber's base plan, rated at both plans.
WITH cust AS (SELECT DISTINCT customer_id, base_plan_id FROM (SELECT DISTINCT * FROM dim_customer) WHERE customer_id IS NOT NULL),
u AS (
    SELECT u.*, c.base_plan_id, upper(trim(u.event_type, ' ')) AS kind
    FROM fact_usage u JOIN cust c ON u.customer_id = c.customer_id
    WHERE u.plan_id IS DISTINCT FROM c.base_plan_id
),
r AS (
    SELECT u.customer_id, u.usage_date, u.base_plan_id,
           CAST(round_even(u.units * CASE u.kind WHEN 'VOICE' THEN t1.per_min_rate WHEN 'DATA' THEN t1.per_gb_rate
                ELSE round_even(t1.per_min_rate * 0.5, 2) END, 2) AS DECIMAL(12, 2)) AS charge_reported,
           CAST(round_even(u.units * CASE u.kind WHEN 'VOICE' THEN t2.per_min_rate WHEN 'DATA' THEN t2.per_gb_rate
                ELSE round_even(t2.per_min_rate * 0.5, 2) END, 2) AS DECIMAL(12, 2)) AS charge_base
    FROM u LEFT JOIN tariff_plans t1 ON u.plan_id = t1.plan_id LEFT JOIN tariff_plans t2 ON u.base_plan_id = t2.plan_id
)
SELECT customer_id, date_trunc('month', usage_date)::DATE AS month_start, base_plan_id, count(*) AS records,
       sum(charge_reported) AS charge_reported, sum(charge_base) AS charge_base,
       CAST(sum(charge_reported) - sum(charge_base) AS DECIMAL(23, 2)) AS difference
FROM r GROUP BY ALL
