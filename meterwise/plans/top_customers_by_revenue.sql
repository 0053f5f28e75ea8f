-- The 100 subscribers with the highest billed revenue.
WITH cust AS (SELECT DISTINCT * FROM dim_customer),
labels AS (SELECT customer_id, array_to_string(list_transform(string_split(trim(region, ' '), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS region, array_to_string(list_transform(string_split(trim(segment, ' '), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS segment FROM cust),
r AS (SELECT customer_id, sum(billed_amount) AS revenue FROM fact_billing GROUP BY ALL HAVING sum(billed_amount) IS NOT NULL),
t AS (SELECT * FROM r ORDER BY revenue DESC, customer_id ASC LIMIT 100)
SELECT row_number() OVER (ORDER BY t.revenue DESC, t.customer_id ASC)::INT AS rank, t.customer_id, l.segment, l.region,
       CAST(t.revenue AS DECIMAL(22, 2)) AS revenue
FROM t LEFT JOIN labels l ON t.customer_id = l.customer_id
