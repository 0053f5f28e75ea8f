-- Usage records that cannot be rated or billed, with the first reason.
SELECT * FROM (
    SELECT u.*,
           CASE WHEN u.customer_id IS NULL OR u.customer_id NOT IN (SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL)
                  THEN 'UNKNOWN_CUSTOMER'
                WHEN u.plan_id IS NULL OR u.plan_id NOT IN (SELECT plan_id FROM tariff_plans WHERE plan_id IS NOT NULL)
                  THEN 'UNKNOWN_PLAN'
                WHEN u.usage_date < DATE '2022-01-01' OR u.usage_date > DATE '2023-06-30' THEN 'OUT_OF_PERIOD'
                WHEN u.units IS NULL OR u.units < 0 THEN 'BAD_UNITS'
           END AS reason
    FROM fact_usage u
) WHERE reason IS NOT NULL
