-- supplier_revenue
SELECT d.supplier_id, d.supplier_name, d.primary_ingredient, d.supplier_is_approved,
       count(DISTINCT f.franchise_id) AS franchises,
       CAST(sum(f.total_price) AS BIGINT) AS revenue,
       count(DISTINCT f.transaction_id) AS orders,
       CAST(sum(f.quantity) AS BIGINT) AS units
FROM fact f LEFT JOIN dim_franchises d ON f.franchise_id = d.franchise_id
GROUP BY ALL
