-- reputation_vs_revenue
, rep AS (
    SELECT DISTINCT franchise_id, reputation_tier, avg_star_rating, total_reviews FROM rs
), sales AS (
    SELECT franchise_id, CAST(sum(total_revenue) AS BIGINT) AS revenue, CAST(sum(total_orders) AS BIGINT) AS orders
    FROM perf GROUP BY franchise_id
)
SELECT rep.franchise_id, rep.reputation_tier, rep.avg_star_rating, rep.total_reviews, sales.revenue, sales.orders
FROM rep LEFT JOIN sales ON rep.franchise_id IS NOT DISTINCT FROM sales.franchise_id
