-- Calendar months each subscriber was active within the period.
WITH cust AS (SELECT DISTINCT * FROM dim_customer),
active AS (
    SELECT customer_id, base_plan_id, segment, unnest(generate_series(lo, hi, INTERVAL 1 MONTH))::DATE AS month_start
    FROM (
        SELECT customer_id, base_plan_id, segment,
               greatest(date_trunc('month', signup_date)::DATE, DATE '2022-01-01') AS lo,
               CASE WHEN churn_flag AND churn_date IS NOT NULL
                    THEN least(date_trunc('month', churn_date)::DATE, DATE '2023-06-01')
                    ELSE DATE '2023-06-01' END AS hi
        FROM cust WHERE signup_date IS NOT NULL
    ) WHERE lo <= hi
)
SELECT customer_id, month_start, base_plan_id, segment FROM active
