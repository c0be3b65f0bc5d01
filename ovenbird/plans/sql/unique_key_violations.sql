-- unique_key_violations
SELECT 'silver_customers' AS model, 'customer_id' AS column_name, CAST(customer_id AS VARCHAR) AS key_value, count(*) AS occurrences FROM s_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL SELECT 'silver_franchises' AS model, 'franchise_id' AS column_name, CAST(franchise_id AS VARCHAR) AS key_value, count(*) AS occurrences FROM s_franchises WHERE franchise_id IS NOT NULL GROUP BY franchise_id HAVING count(*) > 1
UNION ALL SELECT 'silver_suppliers' AS model, 'supplier_id' AS column_name, CAST(supplier_id AS VARCHAR) AS key_value, count(*) AS occurrences FROM s_suppliers WHERE supplier_id IS NOT NULL GROUP BY supplier_id HAVING count(*) > 1
UNION ALL SELECT 'silver_transactions' AS model, 'transaction_id' AS column_name, CAST(transaction_id AS VARCHAR) AS key_value, count(*) AS occurrences FROM s_transactions WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1
UNION ALL SELECT 'silver_customer_reviews' AS model, 'review_id' AS column_name, CAST(review_id AS VARCHAR) AS key_value, count(*) AS occurrences FROM s_reviews WHERE review_id IS NOT NULL GROUP BY review_id HAVING count(*) > 1
UNION ALL SELECT 'gold_dim_customers' AS model, 'customer_id' AS column_name, CAST(customer_id AS VARCHAR) AS key_value, count(*) AS occurrences FROM s_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL SELECT 'gold_dim_suppliers' AS model, 'supplier_id' AS column_name, CAST(supplier_id AS VARCHAR) AS key_value, count(*) AS occurrences FROM s_suppliers WHERE supplier_id IS NOT NULL GROUP BY supplier_id HAVING count(*) > 1
UNION ALL SELECT 'gold_dim_franchises' AS model, 'franchise_id' AS column_name, CAST(franchise_id AS VARCHAR) AS key_value, count(*) AS occurrences FROM dim_franchises WHERE franchise_id IS NOT NULL GROUP BY franchise_id HAVING count(*) > 1
UNION ALL SELECT 'gold_fact_sales' AS model, 'transaction_id' AS column_name, CAST(transaction_id AS VARCHAR) AS key_value, count(*) AS occurrences FROM fact WHERE transaction_id IS NOT NULL GROUP BY transaction_id HAVING count(*) > 1
UNION ALL SELECT 'gold_customer_ltv' AS model, 'customer_id' AS column_name, CAST(customer_id AS VARCHAR) AS key_value, count(*) AS occurrences FROM ltv WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL SELECT 'gold_product_performance' AS model, 'product' AS column_name, CAST(product AS VARCHAR) AS key_value, count(*) AS occurrences FROM prod WHERE product IS NOT NULL GROUP BY product HAVING count(*) > 1
UNION ALL SELECT 'gold_review_sentiment' AS model, 'franchise_id' AS column_name, CAST(franchise_id AS VARCHAR) AS key_value, count(*) AS occurrences FROM rs WHERE franchise_id IS NOT NULL GROUP BY franchise_id HAVING count(*) > 1
