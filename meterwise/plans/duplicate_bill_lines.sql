-- Fingerprints repeated within a customer-month under distinct bill ids.
SELECT customer_id, date_trunc('month', bill_month)::DATE AS bill_month, bill_line_hash, count(*) AS line_count,
       sum(billed_amount) AS total_amount, min(bill_id) AS min_bill_id, max(bill_id) AS max_bill_id
FROM (SELECT DISTINCT * FROM fact_billing)
GROUP BY ALL HAVING count(*) >= 2
