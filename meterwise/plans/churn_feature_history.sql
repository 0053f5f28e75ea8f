-- Features of every subscriber on the first day after each active month, from what was dated before that day.
WITH rated AS (
    SELECT u.*,
           CAST(round_even(u.units * CASE upper(trim(u.event_type, ' '))
                    WHEN 'VOICE' THEN t.per_min_rate
                    WHEN 'DATA' THEN t.per_gb_rate
                    ELSE round_even(t.per_min_rate * 0.5, 2) END, 2) AS DECIMAL(12, 2)) AS expected_charge
    FROM fact_usage u
    LEFT JOIN tariff_plans t ON u.plan_id = t.plan_id
),
ends AS (
    SELECT customer_key, customer_id, signup_date, (k + INTERVAL 1 MONTH)::DATE AS as_of
    FROM (SELECT DISTINCT * FROM dim_customer WHERE signup_date IS NOT NULL),
         generate_series(greatest(date_trunc('month', signup_date), DATE '2022-01-01')::TIMESTAMP,
                         CASE WHEN churn_flag AND churn_date IS NOT NULL THEN least(date_trunc('month', churn_date), DATE '2023-06-01')
                              ELSE DATE '2023-06-01' END::TIMESTAMP, INTERVAL 1 MONTH) AS s(k)
),
daily AS (SELECT customer_id, usage_date, sum(expected_charge) AS c FROM rated GROUP BY ALL),
u AS (
    SELECT e.customer_id, as_of, avg(c::DOUBLE) AS a, stddev_samp(c::DOUBLE) AS sd, max(c) AS mx, count(*) AS n,
           avg(c::DOUBLE) FILTER (WHERE usage_date >= as_of - INTERVAL 3 MONTH) AS recent,
           avg(c::DOUBLE) FILTER (WHERE usage_date < as_of - INTERVAL 3 MONTH) AS earlier
    FROM (SELECT DISTINCT customer_id, as_of FROM ends) e JOIN daily d ON d.customer_id = e.customer_id AND usage_date < as_of
    GROUP BY ALL
),
b AS (
    SELECT e.customer_id, as_of, sum(billed_amount) AS tb, avg(billed_amount::DOUBLE) AS ab, count(DISTINCT bill_month) AS bm,
           sum(billed_amount) FILTER (WHERE upper(trim(charge_type, ' ')) = 'RENTAL') AS rn
    FROM (SELECT DISTINCT customer_id, as_of FROM ends) e JOIN fact_billing f ON f.customer_id = e.customer_id AND bill_month < as_of
    WHERE plan_id IN (SELECT plan_id FROM tariff_plans) AND bill_month BETWEEN DATE '2022-01-01' AND DATE '2023-06-30'
    GROUP BY ALL
)
SELECT e.customer_key, e.as_of,
       CAST(year(e.as_of) * 12 + month(e.as_of) - year(signup_date) * 12 - month(signup_date) AS BIGINT) AS tenure_months,
       coalesce(u.a, 0), coalesce(u.sd, 0), CAST(coalesce(u.mx, 0) AS DECIMAL(22, 2)), coalesce(u.n, 0), coalesce(u.recent, 0),
       coalesce(u.earlier, 0), coalesce(u.recent - u.earlier, 0), CAST(coalesce(b.tb, 0) AS DECIMAL(22, 2)), coalesce(b.ab, 0),
       coalesce(b.bm, 0), CAST(coalesce(b.rn, 0) AS DECIMAL(22, 2))
FROM ends e LEFT JOIN u ON e.customer_id = u.customer_id AND e.as_of = u.as_of LEFT JOIN b ON e.customer_id = b.customer_id AND e.as_of = b.as_of
