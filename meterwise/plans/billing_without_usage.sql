-- Billed customer-months with no usage record.
WITH b AS (
    SELECT customer_id, date_trunc('month', bill_month)::DATE AS bill_month, count(*) AS line_count,
           sum(billed_amount) AS billed_amt
    FROM (SELECT DISTINCT * FROM fact_billing) GROUP BY ALL
)
SELECT * FROM b WHERE NOT EXISTS (
    SELECT 1 FROM fact_usage u WHERE u.customer_id = b.customer_id
      AND date_trunc('month', u.usage_date)::DATE = b.bill_month)
