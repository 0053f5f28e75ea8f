-- Share of rated charge on Saturdays and Sundays per segment and month.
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
labels AS (SELECT customer_id, array_to_string(list_transform(string_split(trim(region, ' '), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS region, array_to_string(list_transform(string_split(trim(segment, ' '), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS segment FROM cust)
SELECT date_trunc('month', r.usage_date)::DATE AS month_start, l.segment, sum(r.expected_charge) AS charge,
       sum(r.expected_charge) FILTER (WHERE dayofweek(r.usage_date) IN (0, 6)) AS weekend_charge,
       CASE WHEN sum(r.expected_charge) <> 0
            THEN (sum(r.expected_charge) FILTER (WHERE dayofweek(r.usage_date) IN (0, 6)))::DOUBLE / sum(r.expected_charge)::DOUBLE END AS weekend_share
FROM rated r JOIN labels l ON r.customer_id = l.customer_id
WHERE r.usage_date BETWEEN DATE '2022-01-01' AND DATE '2023-06-30'
GROUP BY ALL
