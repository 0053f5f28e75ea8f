-- Usage rows numbered from 1 by usage_date, customer_id and usage_id.
SELECT *, row_number() OVER (ORDER BY usage_date, customer_id, usage_id) AS seq FROM fact_usage
