-- The 22-column churn feature table.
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
daily AS (
    SELECT customer_id, usage_date, sum(expected_charge) AS daily_charge
    FROM rated WHERE customer_id IN (SELECT customer_id FROM dim_customer)
    GROUP BY ALL
),
anchor AS (SELECT max(usage_date) AS as_of FROM daily),
u AS (
    SELECT customer_id, avg(daily_charge::DOUBLE) AS a, stddev_samp(daily_charge::DOUBLE) AS sd, max(daily_charge) AS mx,
           count(*) AS n,
           avg(daily_charge::DOUBLE) FILTER (WHERE usage_date >= (SELECT as_of FROM anchor) - INTERVAL 3 MONTH) AS recent,
           avg(daily_charge::DOUBLE) FILTER (WHERE usage_date < (SELECT as_of FROM anchor) - INTERVAL 3 MONTH) AS earlier
    FROM daily GROUP BY ALL
),
b AS (
    SELECT customer_id, sum(billed_amount) AS tb, avg(billed_amount::DOUBLE) AS ab, count(DISTINCT bill_month) AS bm,
           sum(CASE WHEN array_to_string(list_transform(string_split(trim(charge_type, ' '), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') = 'Overage' THEN billed_amount ELSE 0 END) AS ov,
           sum(CASE WHEN array_to_string(list_transform(string_split(trim(charge_type, ' '), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') = 'Rental' THEN billed_amount ELSE 0 END) AS rn
    FROM fact_billing
    WHERE customer_id IN (SELECT customer_id FROM dim_customer)
      AND plan_id IN (SELECT plan_id FROM tariff_plans)
      AND bill_month BETWEEN DATE '2022-01-01' AND DATE '2023-06-30'
    GROUP BY ALL
)
SELECT c.customer_key, array_to_string(list_transform(string_split(trim(c.region, ' '), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS region, array_to_string(list_transform(string_split(trim(c.segment, ' '), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS segment,
       CAST(CASE WHEN c.churn_flag THEN (year(c.churn_date) * 12 + month(c.churn_date)) ELSE 2023 * 12 + 7 END
             - (year(c.signup_date) * 12 + month(c.signup_date)) AS BIGINT) AS tenure_months,
       c.complaint_count, c.churn_flag, split_part(t.plan_id, '_', 2) AS plan_tier, split_part(t.plan_id, '_', 1) AS plan_type,
       t.monthly_rental, coalesce(u.a, 0) AS avg_daily_charge, coalesce(u.sd, 0) AS usage_volatility,
       CAST(coalesce(u.mx, 0) AS DECIMAL(22, 2)) AS max_daily_charge, coalesce(u.n, 0) AS usage_days,
       coalesce(u.recent, 0) AS avg_charge_last_3mo, coalesce(u.earlier, 0) AS avg_charge_earlier,
       coalesce(u.recent - u.earlier, 0) AS usage_trend, CAST(coalesce(b.tb, 0) AS DECIMAL(22, 2)) AS total_billed,
       coalesce(b.ab, 0) AS avg_bill_amount, coalesce(b.bm, 0) AS billing_months,
       CAST(coalesce(b.ov, 0) AS DECIMAL(22, 2)) AS total_overage, CAST(coalesce(b.rn, 0) AS DECIMAL(22, 2)) AS total_rental,
       CASE WHEN b.rn > 0 THEN b.ov::DOUBLE / b.rn::DOUBLE ELSE 0 END AS overage_ratio
FROM cust c LEFT JOIN tariff_plans t ON c.base_plan_id = t.plan_id
LEFT JOIN u ON c.customer_id = u.customer_id LEFT JOIN b ON c.customer_id = b.customer_id
