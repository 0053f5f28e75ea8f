-- The dearest same-type plan with a strictly lower rental, for each tariff.
WITH p AS (SELECT plan_key, plan_id, monthly_rental, split_part(plan_id, '_', 1) AS plan_type FROM tariff_plans)
SELECT a.plan_id, a.monthly_rental,
       arg_max(b.plan_id, (b.monthly_rental, b.plan_key)) AS new_plan_id,
       arg_max(b.monthly_rental, (b.monthly_rental, b.plan_key)) AS new_rental
FROM p a LEFT JOIN p b ON a.plan_type = b.plan_type AND b.monthly_rental < a.monthly_rental
GROUP BY a.plan_key, a.plan_id, a.monthly_rental
