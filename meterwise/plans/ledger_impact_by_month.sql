-- Planted-fault impact per month and fault type.
SELECT date_trunc('month', bill_month)::DATE AS bill_month, anomaly_type, count(*) AS faults,
       count(DISTINCT customer_id) AS customers, sum(amount_impact) AS impact,
       CAST(coalesce(sum(amount_impact) FILTER (WHERE amount_impact < 0), 0) AS DECIMAL(22, 2)) AS negative_impact
FROM anomaly_ledger GROUP BY ALL
