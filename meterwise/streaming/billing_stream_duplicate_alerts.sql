-- Bill lines whose fingerprint an earlier line already billed that customer-month.
WITH b AS (
    SELECT DISTINCT bill_id, customer_id, date_trunc('month', bill_month)::DATE AS bill_month, bill_line_hash, billed_amount
    FROM fact_billing
),
w AS (
    SELECT *, min(bill_id) OVER (PARTITION BY customer_id, bill_month, bill_line_hash) AS first_bill_id FROM b
)
SELECT * FROM w WHERE bill_id > first_bill_id
