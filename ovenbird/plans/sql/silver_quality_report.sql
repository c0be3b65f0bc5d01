-- silver_quality_report
, checks AS (
SELECT 'silver_customers' AS model, 'customer_id' AS column_name, 'unique' AS check_name, 'error' AS severity, CAST((SELECT count(*) FROM (SELECT customer_id FROM s_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL SELECT 'silver_customers' AS model, 'customer_id' AS column_name, 'not_null' AS check_name, 'error' AS severity, CAST((SELECT count(*) FROM s_customers WHERE customer_id IS NULL) AS BIGINT) AS failures
UNION ALL SELECT 'silver_customers' AS model, 'gender' AS column_name, 'accepted_values' AS check_name, 'error' AS severity, CAST((SELECT count(DISTINCT CAST(gender AS VARCHAR)) FROM s_customers WHERE gender IS NOT NULL AND CAST(gender AS VARCHAR) NOT IN ('Female', 'Male', 'Unknown')) AS BIGINT) AS failures
UNION ALL SELECT 'silver_franchises' AS model, 'franchise_id' AS column_name, 'unique' AS check_name, 'error' AS severity, CAST((SELECT count(*) FROM (SELECT franchise_id FROM s_franchises WHERE franchise_id IS NOT NULL GROUP BY franchise_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL SELECT 'silver_franchises' AS model, 'franchise_id' AS column_name, 'not_null' AS check_name, 'error' AS severity, CAST((SELECT count(*) FROM s_franchises WHERE franchise_id IS NULL) AS BIGINT) AS failures
UNION ALL SELECT 'silver_franchises' AS model, 'supplier_id' AS column_name, 'relationships' AS check_name, 'warn' AS severity, CAST((SELECT count(*) FROM s_franchises c WHERE c.supplier_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM s_suppliers p WHERE p.supplier_id = c.supplier_id)) AS BIGINT) AS failures
UNION ALL SELECT 'silver_suppliers' AS model, 'supplier_id' AS column_name, 'unique' AS check_name, 'error' AS severity, CAST((SELECT count(*) FROM (SELECT supplier_id FROM s_suppliers WHERE supplier_id IS NOT NULL GROUP BY supplier_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL SELECT 'silver_suppliers' AS model, 'supplier_id' AS column_name, 'not_null' AS check_name, 'error' AS severity, CAST((SELECT count(*) FROM s_suppliers WHERE supplier_id IS NULL) AS BIGINT) AS failures
UNION ALL SELECT 'silver_transactions' AS model, 'transaction_id' AS column_name, 'unique' AS check_name, 'error' AS severity, CAST((SELECT count(*) FROM (SELECT transaction_id FROM s_transactions WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL SELECT 'silver_transactions' AS model, 'transaction_id' AS column_name, 'not_null' AS check_name, 'error' AS severity, CAST((SELECT count(*) FROM s_transactions WHERE transaction_id IS NULL) AS BIGINT) AS failures
UNION ALL SELECT 'silver_transactions' AS model, 'has_price_mismatch' AS column_name, 'accepted_values' AS check_name, 'error' AS severity, CAST((SELECT count(DISTINCT CAST(has_price_mismatch AS VARCHAR)) FROM s_transactions WHERE has_price_mismatch IS NOT NULL AND CAST(has_price_mismatch AS VARCHAR) NOT IN ('true', 'false')) AS BIGINT) AS failures
UNION ALL SELECT 'silver_transactions' AS model, 'customer_id' AS column_name, 'relationships' AS check_name, 'error' AS severity, CAST((SELECT count(*) FROM s_transactions c WHERE c.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM s_customers p WHERE p.customer_id = c.customer_id)) AS BIGINT) AS failures
UNION ALL SELECT 'silver_transactions' AS model, 'franchise_id' AS column_name, 'relationships' AS check_name, 'error' AS severity, CAST((SELECT count(*) FROM s_transactions c WHERE c.franchise_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM s_franchises p WHERE p.franchise_id = c.franchise_id)) AS BIGINT) AS failures
UNION ALL SELECT 'silver_customer_reviews' AS model, 'review_id' AS column_name, 'unique' AS check_name, 'error' AS severity, CAST((SELECT count(*) FROM (SELECT review_id FROM s_reviews WHERE review_id IS NOT NULL GROUP BY review_id HAVING count(*) > 1)) AS BIGINT) AS failures
UNION ALL SELECT 'silver_customer_reviews' AS model, 'review_id' AS column_name, 'not_null' AS check_name, 'error' AS severity, CAST((SELECT count(*) FROM s_reviews WHERE review_id IS NULL) AS BIGINT) AS failures
UNION ALL SELECT 'silver_customer_reviews' AS model, 'sentiment_bucket' AS column_name, 'accepted_values' AS check_name, 'error' AS severity, CAST((SELECT count(DISTINCT CAST(sentiment_bucket AS VARCHAR)) FROM s_reviews WHERE sentiment_bucket IS NOT NULL AND CAST(sentiment_bucket AS VARCHAR) NOT IN ('Positive', 'Neutral', 'Negative', 'Unrated')) AS BIGINT) AS failures
)
SELECT *, CASE WHEN failures = 0 THEN 'pass' WHEN severity = 'warn' THEN 'warn' ELSE 'fail' END AS status FROM checks
