-- The usage fact: rated rows that match the customer, plan and date dimensions.
WITH rated AS (
    SELECT u.*,
           CAST(round_even(u.units * CASE upper(trim(u.event_type, ' '))
                    WHEN 'VOICE' THEN t.per_min_rate
                    WHEN 'DATA' THEN t.per_gb_rate
                    ELSE round_even(t.per_min_rate * 0.5, 2) END, 2) AS DECIMAL(12, 2)) AS expected_charge
    FROM fact_usage u
    LEFT JOIN tariff_plans t ON u.plan_id = t.plan_id
),
cust AS (SELECT DISTINCT * FROM dim_customer)
SELECT r.usage_id, c.customer_key, t.plan_key, CAST(strftime(r.usage_date, '%Y%m%d') AS BIGINT) AS date_key, r.customer_id,
       r.usage_date, array_to_string(list_transform(string_split(trim(r.event_type, ' '), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS event_type, r.units, r.expected_charge
FROM rated r JOIN cust c ON r.customer_id = c.customer_id JOIN tariff_plans t ON r.plan_id = t.plan_id
WHERE r.usage_date BETWEEN DATE '2022-01-01' AND DATE '2023-06-30'
