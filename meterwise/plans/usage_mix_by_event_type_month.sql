-- Monthly usage by staged event type and segment.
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
SELECT date_trunc('month', r.usage_date)::DATE AS month_start, array_to_string(list_transform(string_split(trim(r.event_type, ' '), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS event_type, l.segment,
       count(*) AS records, sum(r.units) AS units, sum(r.expected_charge) AS charge, count(DISTINCT r.customer_id) AS customers
FROM rated r LEFT JOIN labels l ON r.customer_id = l.customer_id
GROUP BY ALL
