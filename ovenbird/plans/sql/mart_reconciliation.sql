-- mart_reconciliation
, totals AS (
    SELECT 'silver_transactions' AS relation, CAST(sum(total_price) AS BIGINT) AS total_revenue, count(*) AS row_count FROM s_transactions
    UNION ALL SELECT 'gold_fact_sales', CAST(sum(total_price) AS BIGINT), count(*) FROM fact
    UNION ALL SELECT 'gold_franchise_performance', CAST(sum(total_revenue) AS BIGINT), count(*) FROM perf
    UNION ALL SELECT 'gold_customer_ltv', CAST(sum(lifetime_value) AS BIGINT), count(*) FROM ltv
    UNION ALL SELECT 'gold_product_performance', CAST(sum(total_revenue) AS BIGINT), count(*) FROM prod
)
SELECT relation, total_revenue, row_count,
       total_revenue IS NOT DISTINCT FROM (SELECT total_revenue FROM totals WHERE relation = 'gold_fact_sales') AS matches_fact
FROM totals
