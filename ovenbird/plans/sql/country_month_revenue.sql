-- country_month_revenue
SELECT franchise_country, sales_month,
       CAST(sum(total_price) AS BIGINT) AS revenue,
       count(DISTINCT transaction_id) AS orders,
       count(DISTINCT customer_id) AS customers,
       count(DISTINCT franchise_id) AS franchises
FROM fact_m GROUP BY ALL
