SELECT p.*, coalesce(f.franchise_id IS NOT NULL, false) AS franchise_changed,
       coalesce(m.part IS NOT NULL, false) AS month_rewritten
FROM perf p
LEFT JOIN (SELECT DISTINCT franchise_id, coalesce(CAST(sales_month AS VARCHAR), '-') AS part FROM fact_m
           WHERE transaction_id IN (SELECT transactionID FROM till_receipts WHERE arrived_at > TIMESTAMPTZ '2024-12-01 06:00:00+00')) f
       ON f.franchise_id = p.franchise_id AND f.part = coalesce(CAST(p.sales_month AS VARCHAR), '-')
LEFT JOIN (SELECT DISTINCT coalesce(CAST(sales_month AS VARCHAR), '-') AS part FROM fact_m
           WHERE transaction_id IN (SELECT transactionID FROM till_receipts WHERE arrived_at > TIMESTAMPTZ '2024-12-01 06:00:00+00')) m
       ON m.part = coalesce(CAST(p.sales_month AS VARCHAR), '-')
