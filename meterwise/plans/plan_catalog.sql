-- The plan dimension derived from the tariff catalogue.
WITH p AS (
    SELECT *, split_part(plan_id, '_', 1) AS plan_type, split_part(plan_id, '_', 2) AS tier FROM tariff_plans
)
SELECT plan_key, plan_id,
       CASE WHEN tier = '' THEN upper(plan_type[1]) || lower(plan_type[2:])
            ELSE upper(plan_type[1]) || lower(plan_type[2:]) || ' ' || tier END AS plan_name,
       plan_type, tier, monthly_rental, incl_minutes, incl_gb,
       CASE tier WHEN 'S' THEN 100 WHEN 'M' THEN 300 WHEN 'L' THEN 1000 ELSE 0 END::BIGINT AS incl_sms,
       per_min_rate, per_gb_rate, CAST(round_even(per_min_rate * 0.5, 2) AS DECIMAL(8, 4)) AS per_sms_rate
FROM p
