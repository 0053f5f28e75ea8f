-- Bill lines that cannot be loaded, with the first reason.
SELECT * FROM (
    SELECT b.bill_id, b.customer_id, b.bill_month, b.charge_type, b.billed_amount,
           CASE WHEN b.customer_id NOT IN (SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL)
                  OR b.customer_id IS NULL THEN 'UNKNOWN_CUSTOMER'
                WHEN b.plan_id IS NULL OR b.plan_id NOT IN (SELECT plan_id FROM tariff_plans WHERE plan_id IS NOT NULL)
                  THEN 'UNKNOWN_PLAN'
                WHEN b.bill_month <> date_trunc('month', b.bill_month)::DATE THEN 'MISALIGNED_MONTH'
                WHEN b.billed_amount IS NULL THEN 'NULL_AMOUNT'
                WHEN coalesce(upper(trim(b.charge_type, ' ')) NOT IN ('RENTAL', 'USAGE'), true) THEN 'BAD_CHARGE_TYPE'
           END AS reason
    FROM (SELECT DISTINCT * FROM fact_billing) b
) WHERE reason IS NOT NULL
