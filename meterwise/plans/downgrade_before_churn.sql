-- Churners moved to a cheaper plan in their last two rental months, by staged segment.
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
),
cust AS (SELECT DISTINCT * FROM dim_customer),
last2 AS (
    SELECT customer_id, bill_month FROM (
        SELECT customer_id, bill_month, row_number() OVER (PARTITION BY customer_id ORDER BY bill_month DESC) AS r FROM rm
    ) WHERE r <= 2
),
hit AS (SELECT DISTINCT s.customer_id FROM sig s JOIN last2 l USING (customer_id, bill_month))
SELECT array_to_string(list_transform(string_split(trim(c.segment, ' '), ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS segment, count(*) AS churners, count(h.customer_id) AS downgraded,
       count(h.customer_id)::DOUBLE / count(*) AS share
FROM cust c LEFT JOIN hit h ON c.customer_id = h.customer_id
WHERE c.churn_flag
GROUP BY ALL
