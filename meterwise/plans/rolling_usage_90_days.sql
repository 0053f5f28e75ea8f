-- Daily charge with a total over the 90 calendar days ending that day.
WITH rated AS (
    SELECT u.*,
           CAST(round_even(u.units * CASE upper(trim(u.event_type, ' '))
                    WHEN 'VOICE' THEN t.per_min_rate
                    WHEN 'DATA' THEN t.per_gb_rate
                    ELSE round_even(t.per_min_rate * 0.5, 2) END, 2) AS DECIMAL(12, 2)) AS expected_charge
    FROM fact_usage u
    LEFT JOIN tariff_plans t ON u.plan_id = t.plan_id
),
daily AS (
    SELECT customer_id, usage_date, sum(expected_charge) AS daily_charge
    FROM rated WHERE customer_id IN (SELECT customer_id FROM dim_customer)
    GROUP BY ALL
)
SELECT customer_id, usage_date, daily_charge,
       sum(daily_charge) OVER (PARTITION BY customer_id ORDER BY usage_date
                               RANGE BETWEEN INTERVAL 89 DAY PRECEDING AND CURRENT ROW) AS rolling_90d_charge
FROM daily
