SELECT s.supplier_id, s.supplier_name, s.is_approved,
       count(v.franchise_id) AS franchises_served,
       CAST(coalesce(sum(v.total_reviews), 0) AS BIGINT) AS total_reviews,
       CASE WHEN sum(v.rated) > 0 THEN CAST((200 * sum(v.rating_tenths) + 10 * sum(v.rated)) // (20 * sum(v.rated)) AS DOUBLE) / 100 END AS avg_star_rating,
       CASE WHEN avg_star_rating IS NULL THEN 'No Reviews' WHEN avg_star_rating >= 4 THEN 'Strong Reputation'
            WHEN avg_star_rating >= 2.5 THEN 'Mixed Reputation' ELSE 'Poor Reputation' END AS reputation_tier,
       count(*) FILTER (WHERE v.tier = 'Strong Reputation') AS strong_franchises,
       count(*) FILTER (WHERE v.tier = 'Mixed Reputation') AS mixed_franchises,
       count(*) FILTER (WHERE v.tier = 'Poor Reputation') AS poor_franchises,
       count(*) FILTER (WHERE v.tier = 'No Reviews') AS unreviewed_franchises
FROM (SELECT DISTINCT supplier_id, supplier_name, is_approved FROM s_suppliers) s
LEFT JOIN (SELECT f.supplier_id, f.franchise_id, t.total_reviews, t.rated, t.rating_tenths, rs.tier
           FROM (SELECT DISTINCT supplier_id, franchise_id FROM s_franchises) f
           LEFT JOIN review_totals t ON t.franchise_id = f.franchise_id
           LEFT JOIN (SELECT DISTINCT franchise_id, reputation_tier AS tier FROM rs) rs
                  ON rs.franchise_id = f.franchise_id) v
       ON v.supplier_id = s.supplier_id
GROUP BY s.supplier_id, s.supplier_name, s.is_approved
