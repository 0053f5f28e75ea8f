-- Daily usage volume, subscribers, charge and trailing 7-day mean over the period.
WITH rated AS (
    SELECT u.*,
           CAST(round_even(u.units * CASE upper(trim(u.event_type, ' '))
                    WHEN 'VOICE' THEN t.per_min_rate
                    WHEN 'DATA' THEN t.per_gb_rate
                    ELSE round_even(t.per_min_rate * 0.5, 2) END, 2) AS DECIMAL(12, 2)) AS expected_charge
    FROM fact_usage u
    LEFT JOIN tariff_plans t ON u.plan_id = t.plan_id
),
d AS (
    SELECT usage_date, count(*) AS records, count(DISTINCT customer_id) AS active_customers, sum(expected_charge) AS charge
    FROM rated WHERE usage_date BETWEEN DATE '2022-01-01' AND DATE '2023-06-30' GROUP BY ALL
),
days AS (SELECT unnest(generate_series(DATE '2022-01-01', DATE '2023-06-30', INTERVAL 1 DAY))::DATE AS usage_date),
f AS (
    SELECT days.usage_date, coalesce(records, 0) AS records, coalesce(active_customers, 0) AS active_customers,
           CAST(coalesce(charge, 0) AS DECIMAL(22, 2)) AS charge
    FROM days LEFT JOIN d USING (usage_date)
)
SELECT *, avg(charge::DOUBLE) OVER (ORDER BY usage_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS charge_7d_avg FROM f
