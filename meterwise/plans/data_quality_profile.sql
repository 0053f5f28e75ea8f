-- Rows, nulls, distinct values and padded strings per raw column.
SELECT 'tariff_plans' AS table_name, 'plan_key' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE plan_key IS NULL) AS null_count, count(DISTINCT plan_key) AS distinct_count,
       CAST(NULL AS BIGINT) AS padded_count FROM tariff_plans
UNION ALL
SELECT 'tariff_plans' AS table_name, 'plan_id' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE plan_id IS NULL) AS null_count, count(DISTINCT plan_id) AS distinct_count,
       count(*) FILTER (WHERE regexp_matches(plan_id, '^[ ' || chr(9) || chr(160) || ']|[ ' || chr(9) || chr(160) || ']$')) AS padded_count FROM tariff_plans
UNION ALL
SELECT 'tariff_plans' AS table_name, 'monthly_rental' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE monthly_rental IS NULL) AS null_count, count(DISTINCT monthly_rental) AS distinct_count,
       CAST(NULL AS BIGINT) AS padded_count FROM tariff_plans
UNION ALL
SELECT 'tariff_plans' AS table_name, 'incl_minutes' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE incl_minutes IS NULL) AS null_count, count(DISTINCT incl_minutes) AS distinct_count,
       CAST(NULL AS BIGINT) AS padded_count FROM tariff_plans
UNION ALL
SELECT 'tariff_plans' AS table_name, 'incl_gb' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE incl_gb IS NULL) AS null_count, count(DISTINCT incl_gb) AS distinct_count,
       CAST(NULL AS BIGINT) AS padded_count FROM tariff_plans
UNION ALL
SELECT 'tariff_plans' AS table_name, 'per_min_rate' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE per_min_rate IS NULL) AS null_count, count(DISTINCT per_min_rate) AS distinct_count,
       CAST(NULL AS BIGINT) AS padded_count FROM tariff_plans
UNION ALL
SELECT 'tariff_plans' AS table_name, 'per_gb_rate' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE per_gb_rate IS NULL) AS null_count, count(DISTINCT per_gb_rate) AS distinct_count,
       CAST(NULL AS BIGINT) AS padded_count FROM tariff_plans
UNION ALL
SELECT 'dim_customer' AS table_name, 'customer_key' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE customer_key IS NULL) AS null_count, count(DISTINCT customer_key) AS distinct_count,
       CAST(NULL AS BIGINT) AS padded_count FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 'customer_id' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE customer_id IS NULL) AS null_count, count(DISTINCT customer_id) AS distinct_count,
       count(*) FILTER (WHERE regexp_matches(customer_id, '^[ ' || chr(9) || chr(160) || ']|[ ' || chr(9) || chr(160) || ']$')) AS padded_count FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 'region' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE region IS NULL) AS null_count, count(DISTINCT region) AS distinct_count,
       count(*) FILTER (WHERE regexp_matches(region, '^[ ' || chr(9) || chr(160) || ']|[ ' || chr(9) || chr(160) || ']$')) AS padded_count FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 'segment' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE segment IS NULL) AS null_count, count(DISTINCT segment) AS distinct_count,
       count(*) FILTER (WHERE regexp_matches(segment, '^[ ' || chr(9) || chr(160) || ']|[ ' || chr(9) || chr(160) || ']$')) AS padded_count FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 'signup_date' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE signup_date IS NULL) AS null_count, count(DISTINCT signup_date) AS distinct_count,
       CAST(NULL AS BIGINT) AS padded_count FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 'base_plan_id' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE base_plan_id IS NULL) AS null_count, count(DISTINCT base_plan_id) AS distinct_count,
       count(*) FILTER (WHERE regexp_matches(base_plan_id, '^[ ' || chr(9) || chr(160) || ']|[ ' || chr(9) || chr(160) || ']$')) AS padded_count FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 'churn_flag' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE churn_flag IS NULL) AS null_count, count(DISTINCT churn_flag) AS distinct_count,
       CAST(NULL AS BIGINT) AS padded_count FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 'churn_date' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE churn_date IS NULL) AS null_count, count(DISTINCT churn_date) AS distinct_count,
       CAST(NULL AS BIGINT) AS padded_count FROM dim_customer
UNION ALL
SELECT 'dim_customer' AS table_name, 'complaint_count' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE complaint_count IS NULL) AS null_count, count(DISTINCT complaint_count) AS distinct_count,
       CAST(NULL AS BIGINT) AS padded_count FROM dim_customer
UNION ALL
SELECT 'fact_usage' AS table_name, 'usage_id' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE usage_id IS NULL) AS null_count, count(DISTINCT usage_id) AS distinct_count,
       CAST(NULL AS BIGINT) AS padded_count FROM fact_usage
UNION ALL
SELECT 'fact_usage' AS table_name, 'customer_id' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE customer_id IS NULL) AS null_count, count(DISTINCT customer_id) AS distinct_count,
       count(*) FILTER (WHERE regexp_matches(customer_id, '^[ ' || chr(9) || chr(160) || ']|[ ' || chr(9) || chr(160) || ']$')) AS padded_count FROM fact_usage
UNION ALL
SELECT 'fact_usage' AS table_name, 'usage_date' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE usage_date IS NULL) AS null_count, count(DISTINCT usage_date) AS distinct_count,
       CAST(NULL AS BIGINT) AS padded_count FROM fact_usage
UNION ALL
SELECT 'fact_usage' AS table_name, 'event_type' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE event_type IS NULL) AS null_count, count(DISTINCT event_type) AS distinct_count,
       count(*) FILTER (WHERE regexp_matches(event_type, '^[ ' || chr(9) || chr(160) || ']|[ ' || chr(9) || chr(160) || ']$')) AS padded_count FROM fact_usage
UNION ALL
SELECT 'fact_usage' AS table_name, 'units' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE units IS NULL) AS null_count, count(DISTINCT units) AS distinct_count,
       CAST(NULL AS BIGINT) AS padded_count FROM fact_usage
UNION ALL
SELECT 'fact_usage' AS table_name, 'plan_id' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE plan_id IS NULL) AS null_count, count(DISTINCT plan_id) AS distinct_count,
       count(*) FILTER (WHERE regexp_matches(plan_id, '^[ ' || chr(9) || chr(160) || ']|[ ' || chr(9) || chr(160) || ']$')) AS padded_count FROM fact_usage
UNION ALL
SELECT 'fact_billing' AS table_name, 'bill_id' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE bill_id IS NULL) AS null_count, count(DISTINCT bill_id) AS distinct_count,
       CAST(NULL AS BIGINT) AS padded_count FROM fact_billing
UNION ALL
SELECT 'fact_billing' AS table_name, 'customer_id' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE customer_id IS NULL) AS null_count, count(DISTINCT customer_id) AS distinct_count,
       count(*) FILTER (WHERE regexp_matches(customer_id, '^[ ' || chr(9) || chr(160) || ']|[ ' || chr(9) || chr(160) || ']$')) AS padded_count FROM fact_billing
UNION ALL
SELECT 'fact_billing' AS table_name, 'bill_month' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE bill_month IS NULL) AS null_count, count(DISTINCT bill_month) AS distinct_count,
       CAST(NULL AS BIGINT) AS padded_count FROM fact_billing
UNION ALL
SELECT 'fact_billing' AS table_name, 'charge_type' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE charge_type IS NULL) AS null_count, count(DISTINCT charge_type) AS distinct_count,
       count(*) FILTER (WHERE regexp_matches(charge_type, '^[ ' || chr(9) || chr(160) || ']|[ ' || chr(9) || chr(160) || ']$')) AS padded_count FROM fact_billing
UNION ALL
SELECT 'fact_billing' AS table_name, 'plan_id' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE plan_id IS NULL) AS null_count, count(DISTINCT plan_id) AS distinct_count,
       count(*) FILTER (WHERE regexp_matches(plan_id, '^[ ' || chr(9) || chr(160) || ']|[ ' || chr(9) || chr(160) || ']$')) AS padded_count FROM fact_billing
UNION ALL
SELECT 'fact_billing' AS table_name, 'billed_amount' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE billed_amount IS NULL) AS null_count, count(DISTINCT billed_amount) AS distinct_count,
       CAST(NULL AS BIGINT) AS padded_count FROM fact_billing
UNION ALL
SELECT 'fact_billing' AS table_name, 'bill_line_hash' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE bill_line_hash IS NULL) AS null_count, count(DISTINCT bill_line_hash) AS distinct_count,
       count(*) FILTER (WHERE regexp_matches(bill_line_hash, '^[ ' || chr(9) || chr(160) || ']|[ ' || chr(9) || chr(160) || ']$')) AS padded_count FROM fact_billing
UNION ALL
SELECT 'anomaly_ledger' AS table_name, 'ledger_id' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE ledger_id IS NULL) AS null_count, count(DISTINCT ledger_id) AS distinct_count,
       CAST(NULL AS BIGINT) AS padded_count FROM anomaly_ledger
UNION ALL
SELECT 'anomaly_ledger' AS table_name, 'bill_id' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE bill_id IS NULL) AS null_count, count(DISTINCT bill_id) AS distinct_count,
       CAST(NULL AS BIGINT) AS padded_count FROM anomaly_ledger
UNION ALL
SELECT 'anomaly_ledger' AS table_name, 'customer_id' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE customer_id IS NULL) AS null_count, count(DISTINCT customer_id) AS distinct_count,
       count(*) FILTER (WHERE regexp_matches(customer_id, '^[ ' || chr(9) || chr(160) || ']|[ ' || chr(9) || chr(160) || ']$')) AS padded_count FROM anomaly_ledger
UNION ALL
SELECT 'anomaly_ledger' AS table_name, 'bill_month' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE bill_month IS NULL) AS null_count, count(DISTINCT bill_month) AS distinct_count,
       CAST(NULL AS BIGINT) AS padded_count FROM anomaly_ledger
UNION ALL
SELECT 'anomaly_ledger' AS table_name, 'charge_type' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE charge_type IS NULL) AS null_count, count(DISTINCT charge_type) AS distinct_count,
       count(*) FILTER (WHERE regexp_matches(charge_type, '^[ ' || chr(9) || chr(160) || ']|[ ' || chr(9) || chr(160) || ']$')) AS padded_count FROM anomaly_ledger
UNION ALL
SELECT 'anomaly_ledger' AS table_name, 'anomaly_type' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE anomaly_type IS NULL) AS null_count, count(DISTINCT anomaly_type) AS distinct_count,
       count(*) FILTER (WHERE regexp_matches(anomaly_type, '^[ ' || chr(9) || chr(160) || ']|[ ' || chr(9) || chr(160) || ']$')) AS padded_count FROM anomaly_ledger
UNION ALL
SELECT 'anomaly_ledger' AS table_name, 'amount_impact' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE amount_impact IS NULL) AS null_count, count(DISTINCT amount_impact) AS distinct_count,
       CAST(NULL AS BIGINT) AS padded_count FROM anomaly_ledger
UNION ALL
SELECT 'anomaly_ledger' AS table_name, 'detail' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE detail IS NULL) AS null_count, count(DISTINCT detail) AS distinct_count,
       count(*) FILTER (WHERE regexp_matches(detail, '^[ ' || chr(9) || chr(160) || ']|[ ' || chr(9) || chr(160) || ']$')) AS padded_count FROM anomaly_ledger
