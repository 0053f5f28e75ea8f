-- Per calendar month: usage records by what becomes of them, rated and issued amounts, and the gap.
WITH judged AS (
    SELECT DISTINCT u.*,
           u.customer_id IN (SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL) AND t.plan_id IS NOT NULL
             AND u.usage_date BETWEEN DATE '2022-01-01' AND DATE '2023-06-30' AND coalesce(u.units >= 0, false) AS good,
           CAST(round_even(u.units * CASE upper(trim(u.event_type, ' '))
                    WHEN 'VOICE' THEN t.per_min_rate
                    WHEN 'DATA' THEN t.per_gb_rate
                    ELSE round_even(t.per_min_rate * 0.5, 2) END, 2) AS DECIMAL(12, 2)) AS charge
    FROM fact_usage u LEFT JOIN tariff_plans t ON u.plan_id = t.plan_id
), raw_rows AS (
    SELECT date_trunc('month', usage_date)::DATE AS m, count(*) AS raw_records FROM fact_usage GROUP BY 1
), used AS (
    SELECT date_trunc('month', usage_date)::DATE AS m, count(*) AS records, count(*) FILTER (good) AS rated_records,
           sum(charge) FILTER (good) AS rated_amt
    FROM judged GROUP BY 1
), issued AS (
    SELECT date_trunc('month', bill_month)::DATE AS m, count(*) FILTER (usage) AS issued_lines, sum(billed_amount) FILTER (usage) AS issued_amt
    FROM (SELECT DISTINCT bill_id, bill_month, billed_amount, upper(trim(charge_type, ' ')) = 'USAGE' AS usage FROM fact_billing)
    GROUP BY 1
)
SELECT m, coalesce(raw_records, 0), coalesce(raw_records - records, 0), coalesce(records - rated_records, 0), coalesce(rated_records, 0),
       coalesce(rated_amt, 0)::DECIMAL(22, 2), coalesce(issued_lines, 0), coalesce(issued_amt, 0)::DECIMAL(22, 2),
       (coalesce(issued_amt, 0) - coalesce(rated_amt, 0))::DECIMAL(23, 2)
FROM raw_rows JOIN used USING (m) FULL JOIN issued USING (m)
