-- Daily usage of accounts holding at least 1% of all usage records.
WITH rated AS (
    SELECT u.*,
           CAST(round_even(u.units * CASE upper(trim(u.event_type, ' '))
                    WHEN 'VOICE' THEN t.per_min_rate
                    WHEN 'DATA' THEN t.per_gb_rate
                    ELSE round_even(t.per_min_rate * 0.5, 2) END, 2) AS DECIMAL(12, 2)) AS expected_charge
    FROM fact_usage u
    LEFT JOIN tariff_plans t ON u.plan_id = t.plan_id
),
heavy AS (
    SELECT customer_id FROM fact_usage GROUP BY customer_id
    HAVING count(*) >= 0.01 * (SELECT count(*) FROM fact_usage)
),
per_day AS (SELECT usage_date, count(*) AS n FROM fact_usage GROUP BY ALL)
SELECT r.customer_id, r.usage_date, count(*) AS records, CAST(sum(r.expected_charge) AS DECIMAL(22, 2)) AS charge,
       count(*)::DOUBLE / any_value(p.n) AS day_share
FROM rated r JOIN per_day p USING (usage_date)
WHERE r.customer_id IN (SELECT customer_id FROM heavy)
GROUP BY r.customer_id, r.usage_date
