-- Subscribers of each signup cohort still active k months later.
WITH c AS (
    SELECT DISTINCT * FROM dim_customer
    WHERE signup_date IS NOT NULL AND NOT (churn_flag AND churn_date IS NULL)
),
g AS (
    SELECT date_trunc('month', signup_date)::DATE AS cohort,
           CASE WHEN churn_flag THEN date_trunc('month', churn_date)::DATE END AS churn_m
    FROM c
),
k AS (
    SELECT cohort, churn_m, unnest(generate_series(0, (2023 * 12 + 6) - (year(cohort) * 12 + month(cohort)))) AS k
    FROM g WHERE (2023 * 12 + 6) - (year(cohort) * 12 + month(cohort)) >= 0
)
SELECT cohort, k::INT AS k, count(*) AS cohort_size,
       count(*) FILTER (WHERE churn_m IS NULL OR churn_m >= cohort + to_months(k)) AS active,
       (count(*) FILTER (WHERE churn_m IS NULL OR churn_m >= cohort + to_months(k)))::DOUBLE / count(*) AS retention
FROM k GROUP BY ALL
