-- Billed revenue per quarter and region, split into rental and usage.
WITH cust AS (SELECT DISTINCT * FROM dim_customer),
labels AS (SELECT customer_id, array_to_string(list_transform(string_split(trim(region, ' '), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS region, array_to_string(list_transform(string_split(trim(segment, ' '), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS segment FROM cust)
SELECT year(b.bill_month)::INT AS year, quarter(b.bill_month)::INT AS quarter, l.region,
       CAST(coalesce(sum(b.billed_amount) FILTER (WHERE upper(trim(b.charge_type, ' ')) = 'RENTAL'), 0) AS DECIMAL(22, 2)) AS rental,
       CAST(coalesce(sum(b.billed_amount) FILTER (WHERE upper(trim(b.charge_type, ' ')) = 'USAGE'), 0) AS DECIMAL(22, 2)) AS usage,
       CAST(coalesce(sum(b.billed_amount), 0) AS DECIMAL(22, 2)) AS total
FROM fact_billing b LEFT JOIN labels l ON b.customer_id = l.customer_id
GROUP BY ALL
