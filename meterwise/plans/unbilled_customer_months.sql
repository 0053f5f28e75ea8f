-- Customer-months with in-period usage by known subscribers but no bill line.
WITH rated AS (
    SELECT u.*,
           CAST(round_even(u.units * CASE upper(trim(u.event_type, ' '))
                    WHEN 'VOICE' THEN t.per_min_rate
                    WHEN 'DATA' THEN t.per_gb_rate
                    ELSE round_even(t.per_min_rate * 0.5, 2) END, 2) AS DECIMAL(12, 2)) AS expected_charge
    FROM fact_usage u
    LEFT JOIN tariff_plans t ON u.plan_id = t.plan_id
),
m AS (
    SELECT customer_id, date_trunc('month', usage_date)::DATE AS month_start, count(*) AS usage_records,
           sum(expected_charge) AS expected_amt
    FROM rated
    WHERE customer_id IN (SELECT customer_id FROM dim_customer)
      AND usage_date BETWEEN DATE '2022-01-01' AND DATE '2023-06-30'
    GROUP BY ALL
)
SELECT * FROM m WHERE NOT EXISTS (
    SELECT 1 FROM fact_billing b WHERE b.customer_id = m.customer_id
      AND date_trunc('month', b.bill_month)::DATE = m.month_start)
