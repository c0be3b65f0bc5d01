-- payment_method_mix
, pm AS (
    SELECT sales_month, payment_method, CAST(sum(total_price) AS BIGINT) AS revenue,
           count(DISTINCT transaction_id) AS orders
    FROM fact_m GROUP BY ALL
), pm_tot AS (
    SELECT *, sum(revenue) OVER (PARTITION BY sales_month) AS month_revenue FROM pm
)
SELECT sales_month, payment_method, revenue, orders,
       CASE WHEN coalesce(month_revenue, 0) = 0 OR revenue IS NULL THEN NULL
            ELSE sign(revenue) * sign(month_revenue)
                 * CAST((200 * abs(100 * revenue) + abs(month_revenue)) // (2 * abs(month_revenue)) AS DOUBLE) / 100 END AS revenue_share
FROM pm_tot
