-- Revenue per month and staged charge type with the change from the calendar month before.
WITH monthly AS (
    SELECT date_trunc('month', bill_month)::DATE AS bill_month,
           upper(trim(charge_type, ' ')[1]) || lower(trim(charge_type, ' ')[2:]) AS charge_type,
           count(*) AS lines, count(DISTINCT customer_id) AS customers, sum(billed_amount) AS revenue
    FROM fact_billing GROUP BY ALL
)
SELECT a.bill_month, a.charge_type, a.lines, a.customers, a.revenue, b.revenue AS prev_revenue,
       CASE WHEN b.revenue <> 0 THEN (a.revenue - b.revenue)::DOUBLE / b.revenue::DOUBLE END AS growth
FROM monthly a LEFT JOIN monthly b
  ON b.charge_type = a.charge_type AND b.bill_month = (a.bill_month - INTERVAL 1 MONTH)::DATE
