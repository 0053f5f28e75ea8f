-- Recomputed fingerprint of every bill line.
SELECT bill_id,
       sha1(concat_ws('|', coalesce(customer_id, ''), coalesce(strftime(bill_month, '%Y-%m-%d'), ''),
                      coalesce(charge_type, ''), coalesce(plan_id, ''),
                      coalesce(CAST(CAST(billed_amount AS DECIMAL(38, 2)) AS VARCHAR), ''))) AS fingerprint
FROM fact_billing
