-- Moves to a plan with a lower list rental between consecutive billed rental months.
WITH rl AS (
    SELECT DISTINCT b.* FROM fact_billing b WHERE upper(trim(b.charge_type, ' ')) = 'RENTAL'
),
rm AS (
    SELECT customer_id, date_trunc('month', bill_month)::DATE AS bill_month,
           arg_max(rl.plan_id, bill_id) AS plan_id, arg_max(t.monthly_rental, bill_id) AS list_rental
    FROM rl JOIN tariff_plans t ON rl.plan_id = t.plan_id
    GROUP BY ALL
),
sig AS (
    SELECT * FROM (
        SELECT customer_id, bill_month, lag(plan_id) OVER w AS prev_plan_id, plan_id,
               list_rental, lag(list_rental) OVER w AS prev_rental
        FROM rm WINDOW w AS (PARTITION BY customer_id ORDER BY bill_month)
    ) WHERE list_rental < prev_rental
)
SELECT customer_id, bill_month, prev_plan_id, plan_id, CAST(list_rental - prev_rental AS DECIMAL(13, 2)) AS rental_delta
FROM sig
