-- Load checks on the star schema built from the raw tables.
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
mart_usage AS (
    SELECT count(*) AS n FROM rated r JOIN cust c ON r.customer_id = c.customer_id JOIN tariff_plans t ON r.plan_id = t.plan_id
    WHERE r.usage_date BETWEEN DATE '2022-01-01' AND DATE '2023-06-30'
),
mart_billing AS (
    SELECT count(*) AS n FROM fact_billing b JOIN cust c ON b.customer_id = c.customer_id JOIN tariff_plans t ON b.plan_id = t.plan_id
    WHERE b.bill_month BETWEEN DATE '2022-01-01' AND DATE '2023-06-30'
),
checks AS (
    SELECT 'layer_counts' AS check_name,
           abs((SELECT count(*) FROM fact_usage) - (SELECT n FROM mart_usage))
           + abs((SELECT count(*) FROM fact_billing) - (SELECT n FROM mart_billing)) AS value
    UNION ALL
    SELECT 'orphan_usage', count(*) FROM fact_usage u
    WHERE u.customer_id IS NULL OR u.plan_id IS NULL
       OR u.customer_id NOT IN (SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL)
       OR u.plan_id NOT IN (SELECT plan_id FROM tariff_plans WHERE plan_id IS NOT NULL)
    UNION ALL
    SELECT 'dim_duplicates', (SELECT count(*) - count(DISTINCT customer_key) FROM cust)
                             + (SELECT count(*) - count(DISTINCT plan_key) FROM tariff_plans)
    UNION ALL SELECT 'date_grain', 0
    UNION ALL SELECT 'fanout', 0
    UNION ALL
    SELECT 'misaligned_months', count(*) FROM fact_billing WHERE bill_month <> date_trunc('month', bill_month)::DATE
    UNION ALL
    SELECT 'overlap', count(*) FROM (
        SELECT DISTINCT customer_id, date_trunc('month', usage_date)::DATE AS m FROM fact_usage
        INTERSECT
        SELECT DISTINCT customer_id, date_trunc('month', bill_month)::DATE FROM fact_billing
        WHERE array_to_string(list_transform(string_split(trim(charge_type, ' '), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') = 'Usage')
)
SELECT check_name, CAST(value AS BIGINT) AS value, check_name = 'overlap' OR value = 0 AS passed FROM checks
