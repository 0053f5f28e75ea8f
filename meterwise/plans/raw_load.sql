-- Rows per raw table.
SELECT 'tariff_plans' AS table_name, count(*) AS row_count FROM tariff_plans
UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'fact_usage', count(*) FROM fact_usage
UNION ALL SELECT 'fact_billing', count(*) FROM fact_billing
UNION ALL SELECT 'anomaly_ledger', count(*) FROM anomaly_ledger
