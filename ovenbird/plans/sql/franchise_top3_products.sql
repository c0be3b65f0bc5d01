-- franchise_top3_products
, pr AS (
    SELECT franchise_id, sales_month, product, CAST(sum(total_price) AS BIGINT) AS revenue
    FROM fact_m WHERE sales_month IS NOT NULL GROUP BY ALL
)
SELECT franchise_id, sales_month, CAST(position AS INTEGER) AS position, product, revenue FROM (
    SELECT *, row_number() OVER (PARTITION BY franchise_id, sales_month
                                 ORDER BY revenue DESC NULLS LAST, product ASC NULLS LAST) AS position
    FROM pr)
WHERE position <= 3
