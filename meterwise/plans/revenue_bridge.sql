WITH lines AS (
    SELECT DISTINCT ON (bill_id) customer_id, CAST(date_trunc('month', bill_month) AS DATE) AS m,
           upper(trim(charge_type)) = 'RENTAL' AS rental, coalesce(billed_amount, 0) AS amount
    FROM fact_billing WHERE bill_month >= DATE '2022-01-01' AND bill_month < DATE '2023-07-01'
),
per AS (
    SELECT customer_id, m, sum(amount) AS total, coalesce(sum(amount) FILTER (WHERE rental), 0) AS rental
    FROM lines GROUP BY ALL
),
months AS (SELECT CAST(unnest(generate_series(DATE '2022-02-01', DATE '2023-06-01', INTERVAL 1 MONTH)) AS DATE) AS m),
pairs AS (
    SELECT mo.m, now.total AS now_total, now.rental AS now_rental, old.total AS old_total, old.rental AS old_rental,
           (SELECT min(p.m) FROM per p WHERE p.customer_id = c.customer_id) < mo.m AS known
    FROM months mo CROSS JOIN (SELECT DISTINCT customer_id FROM per) c
    LEFT JOIN per now ON now.customer_id = c.customer_id AND now.m = mo.m
    LEFT JOIN per old ON old.customer_id = c.customer_id AND old.m = mo.m - INTERVAL 1 MONTH
)
SELECT m, coalesce(sum(old_total), 0) AS opening,
       coalesce(sum(now_total) FILTER (WHERE NOT known), 0) AS new_amt,
       coalesce(sum(now_total) FILTER (WHERE known AND old_total IS NULL), 0) AS returned_amt,
       coalesce(-sum(old_total) FILTER (WHERE now_total IS NULL), 0) AS lost_amt,
       coalesce(sum(now_rental - old_rental), 0) AS rental_change,
       coalesce(sum((now_total - now_rental) - (old_total - old_rental)), 0) AS usage_change,
       coalesce(sum(now_total), 0) AS closing
FROM pairs GROUP BY m
