-- Rental lines not charged at the full rental of the plan they name.
SELECT b.bill_id, b.customer_id, b.bill_month, b.plan_id, b.billed_amount, t.monthly_rental AS list_rental,
       CAST(b.billed_amount - t.monthly_rental AS DECIMAL(13, 2)) AS difference
FROM (SELECT DISTINCT * FROM fact_billing) b LEFT JOIN tariff_plans t ON b.plan_id = t.plan_id
WHERE upper(trim(b.charge_type, ' ')) = 'RENTAL'
  AND (t.monthly_rental IS NULL OR b.billed_amount IS NULL OR b.billed_amount <> t.monthly_rental)
