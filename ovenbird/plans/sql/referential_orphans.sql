-- referential_orphans
SELECT 'silver_franchises' AS model, 'supplier_id' AS column_name, 'silver_suppliers' AS parent_model, supplier_id AS orphan_value, count(*) AS child_rows, 'warn' AS severity FROM s_franchises c WHERE supplier_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM s_suppliers p WHERE p.supplier_id = c.supplier_id) GROUP BY supplier_id
UNION ALL SELECT 'silver_transactions' AS model, 'customer_id' AS column_name, 'silver_customers' AS parent_model, customer_id AS orphan_value, count(*) AS child_rows, 'error' AS severity FROM s_transactions c WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM s_customers p WHERE p.customer_id = c.customer_id) GROUP BY customer_id
UNION ALL SELECT 'silver_transactions' AS model, 'franchise_id' AS column_name, 'silver_franchises' AS parent_model, franchise_id AS orphan_value, count(*) AS child_rows, 'error' AS severity FROM s_transactions c WHERE franchise_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM s_franchises p WHERE p.franchise_id = c.franchise_id) GROUP BY franchise_id
UNION ALL SELECT 'gold_fact_sales' AS model, 'customer_id' AS column_name, 'gold_dim_customers' AS parent_model, customer_id AS orphan_value, count(*) AS child_rows, 'error' AS severity FROM fact c WHERE customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM s_customers p WHERE p.customer_id = c.customer_id) GROUP BY customer_id
UNION ALL SELECT 'gold_fact_sales' AS model, 'franchise_id' AS column_name, 'gold_dim_franchises' AS parent_model, franchise_id AS orphan_value, count(*) AS child_rows, 'error' AS severity FROM fact c WHERE franchise_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_franchises p WHERE p.franchise_id = c.franchise_id) GROUP BY franchise_id
