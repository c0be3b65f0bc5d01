-- gold_quality_report
, checks AS (
SELECT 'gold_dim_customers' AS model, 'customer_id' AS column_name, 'unique' AS check_name, 'error' AS severity, CAST((SELECT count(*) FROM (SELECT customer_id FROM s_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL SELECT 'gold_dim_customers' AS model, 'customer_id' AS column_name, 'not_null' AS check_name, 'error' AS severity, CAST((SELECT count(*) FROM s_customers WHERE customer_id IS NULL) AS BIGINT) AS failures
UNION ALL SELECT 'gold_dim_suppliers' AS model, 'supplier_id' AS column_name, 'unique' AS check_name, 'error' AS severity, CAST((SELECT count(*) FROM (SELECT supplier_id FROM s_suppliers WHERE supplier_id IS NOT NULL GROUP BY supplier_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL SELECT 'gold_dim_suppliers' AS model, 'supplier_id' AS column_name, 'not_null' AS check_name, 'error' AS severity, CAST((SELECT count(*) FROM s_suppliers WHERE supplier_id IS NULL) AS BIGINT) AS failures
UNION ALL SELECT 'gold_dim_franchises' AS model, 'franchise_id' AS column_name, 'unique' AS check_name, 'error' AS severity, CAST((SELECT count(*) FROM (SELECT franchise_id FROM dim_franchises WHERE franchise_id IS NOT NULL GROUP BY franchise_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL SELECT 'gold_dim_franchises' AS model, 'franchise_id' AS column_name, 'not_null' AS check_name, 'error' AS severity, CAST((SELECT count(*) FROM dim_franchises WHERE franchise_id IS NULL) AS BIGINT) AS failures
UNION ALL SELECT 'gold_fact_sales' AS model, 'transaction_id' AS column_name, 'unique' AS check_name, 'error' AS severity, CAST((SELECT count(*) FROM (SELECT transaction_id FROM fact WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL SELECT 'gold_fact_sales' AS model, 'transaction_id' AS column_name, 'not_null' AS check_name, 'error' AS severity, CAST((SELECT count(*) FROM fact WHERE transaction_id IS NULL) AS BIGINT) AS failures
UNION ALL SELECT 'gold_fact_sales' AS model, 'customer_id' AS column_name, 'relationships' AS check_name, 'error' AS severity, CAST((SELECT count(*) FROM fact c WHERE c.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM s_customers p WHERE p.customer_id = c.customer_id)) AS BIGINT) AS failures
UNION ALL SELECT 'gold_fact_sales' AS model, 'franchise_id' AS column_name, 'relationships' AS check_name, 'error' AS severity, CAST((SELECT count(*) FROM fact c WHERE c.franchise_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_franchises p WHERE p.franchise_id = c.franchise_id)) AS BIGINT) AS failures
UNION ALL SELECT 'gold_franchise_performance' AS model, 'franchise_id' AS column_name, 'not_null' AS check_name, 'error' AS severity, CAST((SELECT count(*) FROM perf WHERE franchise_id IS NULL) AS BIGINT) AS failures
UNION ALL SELECT 'gold_customer_ltv' AS model, 'customer_id' AS column_name, 'unique' AS check_name, 'error' AS severity, CAST((SELECT count(*) FROM (SELECT customer_id FROM ltv WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL SELECT 'gold_customer_ltv' AS model, 'customer_id' AS column_name, 'not_null' AS check_name, 'error' AS severity, CAST((SELECT count(*) FROM ltv WHERE customer_id IS NULL) AS BIGINT) AS failures
UNION ALL SELECT 'gold_customer_ltv' AS model, 'customer_status' AS column_name, 'accepted_values' AS check_name, 'error' AS severity, CAST((SELECT count(DISTINCT CAST(customer_status AS VARCHAR)) FROM ltv WHERE customer_status IS NOT NULL AND CAST(customer_status AS VARCHAR) NOT IN ('Active', 'At Risk', 'Churned')) AS BIGINT) AS failures
UNION ALL SELECT 'gold_customer_ltv' AS model, 'value_segment' AS column_name, 'accepted_values' AS check_name, 'error' AS severity, CAST((SELECT count(DISTINCT CAST(value_segment AS VARCHAR)) FROM ltv WHERE value_segment IS NOT NULL AND CAST(value_segment AS VARCHAR) NOT IN ('High Value', 'Medium Value', 'Low Value')) AS BIGINT) AS failures
UNION ALL SELECT 'gold_product_performance' AS model, 'product' AS column_name, 'unique' AS check_name, 'error' AS severity, CAST((SELECT count(*) FROM (SELECT product FROM prod WHERE product IS NOT NULL GROUP BY product HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL SELECT 'gold_product_performance' AS model, 'product' AS column_name, 'not_null' AS check_name, 'error' AS severity, CAST((SELECT count(*) FROM prod WHERE product IS NULL) AS BIGINT) AS failures
UNION ALL SELECT 'gold_review_sentiment' AS model, 'franchise_id' AS column_name, 'unique' AS check_name, 'error' AS severity, CAST((SELECT count(*) FROM (SELECT franchise_id FROM rs WHERE franchise_id IS NOT NULL GROUP BY franchise_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL SELECT 'gold_review_sentiment' AS model, 'franchise_id' AS column_name, 'not_null' AS check_name, 'error' AS severity, CAST((SELECT count(*) FROM rs WHERE franchise_id IS NULL) AS BIGINT) AS failures
UNION ALL SELECT 'gold_review_sentiment' AS model, 'reputation_tier' AS column_name, 'accepted_values' AS check_name, 'error' AS severity, CAST((SELECT count(DISTINCT CAST(reputation_tier AS VARCHAR)) FROM rs WHERE reputation_tier IS NOT NULL AND CAST(reputation_tier AS VARCHAR) NOT IN ('Strong Reputation', 'Mixed Reputation', 'Poor Reputation', 'No Reviews')) AS BIGINT) AS failures
)
SELECT *, CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status FROM checks
