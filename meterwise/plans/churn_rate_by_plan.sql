-- Churn share per plan type and tier of the base plan.
SELECT split_part(t.plan_id, '_', 1) AS plan_type, split_part(t.plan_id, '_', 2) AS tier, count(*) AS customers,
       count(*) FILTER (WHERE c.churn_flag) AS churned, (count(*) FILTER (WHERE c.churn_flag))::DOUBLE / count(*) AS churn_share
FROM (SELECT DISTINCT * FROM dim_customer) c LEFT JOIN tariff_plans t ON c.base_plan_id = t.plan_id
GROUP BY ALL
