-- Customer-months whose bill fell by more than 30% from the previous billed month.
WITH monthly AS (
    SELECT customer_id, date_trunc('month', bill_month)::DATE AS bill_month, sum(billed_amount) AS revenue
    FROM fact_billing GROUP BY ALL
),
w AS (
    SELECT *, lag(revenue) OVER (PARTITION BY customer_id ORDER BY bill_month) AS prev_revenue FROM monthly
)
SELECT customer_id, bill_month, revenue, prev_revenue, CAST(revenue - prev_revenue AS DECIMAL(23, 2)) AS mom_delta
FROM w WHERE revenue - prev_revenue < -0.30 * prev_revenue
