-- Whole months from signup month to churn month or to the period end.
SELECT DISTINCT customer_key, customer_id, signup_date, churn_flag, churn_date,
       CAST(CASE WHEN churn_flag THEN (year(churn_date) * 12 + month(churn_date)) ELSE 2023 * 12 + 7 END
             - (year(signup_date) * 12 + month(signup_date)) AS BIGINT) AS tenure_months
FROM dim_customer
