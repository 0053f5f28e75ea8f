-- Churn share and mean tenure by complaints logged.
SELECT CASE WHEN complaint_count IS NULL THEN 'unknown' WHEN complaint_count >= 5 THEN '5+'
            ELSE CAST(complaint_count AS VARCHAR) END AS complaint_band,
       count(*) AS customers, count(*) FILTER (WHERE churn_flag) AS churned,
       (count(*) FILTER (WHERE churn_flag))::DOUBLE / count(*) AS churn_share,
       avg(CAST(CASE WHEN churn_flag THEN (year(churn_date) * 12 + month(churn_date)) ELSE 2023 * 12 + 7 END
             - (year(signup_date) * 12 + month(signup_date)) AS DOUBLE)) AS mean_tenure
FROM (SELECT DISTINCT * FROM dim_customer) GROUP BY ALL
