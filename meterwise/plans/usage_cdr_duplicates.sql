-- Usage content recorded under two or more usage ids.
SELECT customer_id, usage_date, event_type, units, plan_id, count(*) AS record_count,
       count(DISTINCT usage_id) AS distinct_ids, min(usage_id) AS first_usage_id
FROM fact_usage GROUP BY ALL HAVING count(DISTINCT usage_id) >= 2
