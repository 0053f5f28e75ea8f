-- Customer-days more than three sample deviations above the subscriber's mean.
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
),
s AS (SELECT customer_id, count(daily_charge) AS n, avg(daily_charge::DOUBLE) AS mean_charge,
             stddev_samp(daily_charge::DOUBLE) AS sd_charge FROM daily GROUP BY ALL)
SELECT d.customer_id, d.usage_date, d.daily_charge, s.mean_charge, s.sd_charge,
       (d.daily_charge::DOUBLE - s.mean_charge) / s.sd_charge AS z
FROM daily d JOIN s USING (customer_id)
WHERE s.n >= 10 AND s.sd_charge > 0 AND d.daily_charge::DOUBLE > s.mean_charge + 3 * s.sd_charge
