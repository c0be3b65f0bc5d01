-- franchise_daily_sales
SELECT franchise_id, transaction_date, CAST(sum(total_price) AS BIGINT) AS revenue,
       count(DISTINCT transaction_id) AS orders, CAST(sum(quantity) AS BIGINT) AS units,
       count(DISTINCT customer_id) AS customers
FROM s_transactions GROUP BY ALL
