-- null_key_counts
SELECT 'silver_customers' AS model, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS null_rows, count(*) AS total_rows FROM s_customers
UNION ALL SELECT 'silver_franchises' AS model, 'franchise_id' AS column_name, count(*) FILTER (WHERE franchise_id IS NULL) AS null_rows, count(*) AS total_rows FROM s_franchises
UNION ALL SELECT 'silver_suppliers' AS model, 'supplier_id' AS column_name, count(*) FILTER (WHERE supplier_id IS NULL) AS null_rows, count(*) AS total_rows FROM s_suppliers
UNION ALL SELECT 'silver_transactions' AS model, 'transaction_id' AS column_name, count(*) FILTER (WHERE transaction_id IS NULL) AS null_rows, count(*) AS total_rows FROM s_transactions
UNION ALL SELECT 'silver_customer_reviews' AS model, 'review_id' AS column_name, count(*) FILTER (WHERE review_id IS NULL) AS null_rows, count(*) AS total_rows FROM s_reviews
UNION ALL SELECT 'gold_dim_customers' AS model, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS null_rows, count(*) AS total_rows FROM s_customers
UNION ALL SELECT 'gold_dim_suppliers' AS model, 'supplier_id' AS column_name, count(*) FILTER (WHERE supplier_id IS NULL) AS null_rows, count(*) AS total_rows FROM s_suppliers
UNION ALL SELECT 'gold_dim_franchises' AS model, 'franchise_id' AS column_name, count(*) FILTER (WHERE franchise_id IS NULL) AS null_rows, count(*) AS total_rows FROM dim_franchises
UNION ALL SELECT 'gold_fact_sales' AS model, 'transaction_id' AS column_name, count(*) FILTER (WHERE transaction_id IS NULL) AS null_rows, count(*) AS total_rows FROM fact
UNION ALL SELECT 'gold_franchise_performance' AS model, 'franchise_id' AS column_name, count(*) FILTER (WHERE franchise_id IS NULL) AS null_rows, count(*) AS total_rows FROM perf
UNION ALL SELECT 'gold_customer_ltv' AS model, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL) AS null_rows, count(*) AS total_rows FROM ltv
UNION ALL SELECT 'gold_product_performance' AS model, 'product' AS column_name, count(*) FILTER (WHERE product IS NULL) AS null_rows, count(*) AS total_rows FROM prod
UNION ALL SELECT 'gold_review_sentiment' AS model, 'franchise_id' AS column_name, count(*) FILTER (WHERE franchise_id IS NULL) AS null_rows, count(*) AS total_rows FROM rs
