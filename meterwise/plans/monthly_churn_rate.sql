-- Churned in each month over active at the start of that month.
WITH c AS (
    SELECT DISTINCT * FROM dim_customer
    WHERE signup_date IS NOT NULL AND NOT (churn_flag AND churn_date IS NULL)
),
g AS (
    SELECT date_trunc('month', signup_date)::DATE AS s, CASE WHEN churn_flag THEN date_trunc('month', churn_date)::DATE END AS ch
    FROM c
),
months AS (SELECT unnest(generate_series(DATE '2022-01-01', DATE '2023-06-01', INTERVAL 1 MONTH))::DATE AS month_start)
SELECT month_start,
       count(g.s) FILTER (WHERE g.s <= month_start AND (g.ch IS NULL OR g.ch >= month_start)) AS active_at_start,
       count(g.s) FILTER (WHERE g.ch = month_start) AS churned,
       CASE WHEN count(g.s) FILTER (WHERE g.s <= month_start AND (g.ch IS NULL OR g.ch >= month_start)) > 0
            THEN (count(g.s) FILTER (WHERE g.ch = month_start))::DOUBLE
                 / count(g.s) FILTER (WHERE g.s <= month_start AND (g.ch IS NULL OR g.ch >= month_start)) END AS churn_rate
FROM months, g GROUP BY month_start
