-- customer_segment_matrix
SELECT customer_status, value_segment, count(*) AS customers,
       CAST(sum(lifetime_value) AS BIGINT) AS lifetime_value,
       avg(CAST(total_orders AS DOUBLE)) AS avg_orders
FROM ltv GROUP BY ALL
