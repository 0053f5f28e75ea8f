-- Revenue per billed subscriber per month and segment.
WITH cust AS (SELECT DISTINCT * FROM dim_customer),
labels AS (SELECT customer_id, array_to_string(list_transform(string_split(trim(region, ' '), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS region, array_to_string(list_transform(string_split(trim(segment, ' '), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS segment FROM cust)
SELECT date_trunc('month', b.bill_month)::DATE AS bill_month, l.segment, count(DISTINCT b.customer_id) AS customers,
       sum(b.billed_amount) AS revenue, sum(b.billed_amount)::DOUBLE / count(DISTINCT b.customer_id) AS arpu
FROM fact_billing b JOIN labels l ON b.customer_id = l.customer_id
GROUP BY ALL
