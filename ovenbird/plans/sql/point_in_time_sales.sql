-- Purchases and reviews before each line, looked up one line at a time.
SELECT transaction_id, transaction_ts, customer_id, franchise_id, total_price, status_before, segment_before,
       rated AS rated_reviews_before, average AS avg_rating_before,
       CASE WHEN average IS NULL THEN 'No Reviews' WHEN average >= 4 THEN 'Strong Reputation'
            WHEN average >= 2.5 THEN 'Mixed Reputation' ELSE 'Poor Reputation' END AS reputation_before
FROM (SELECT s.transaction_id, s.transaction_ts, s.customer_id, s.franchise_id, s.total_price, h.status_before, h.segment_before,
             coalesce(r.rated, 0) AS rated,
             CASE WHEN r.rated > 0 THEN CAST((200 * r.tenths + 10 * r.rated) // (20 * r.rated) AS DOUBLE) / 100 END AS average
      FROM settled s
      LEFT JOIN (SELECT d.customer_id, d.day,
                        CASE WHEN (d.day - 1 - max(f.transaction_date)) <= 30 THEN 'Active' WHEN (d.day - 1 - max(f.transaction_date)) <= 90 THEN 'At Risk' ELSE 'Churned' END AS status_before,
                        CASE WHEN sum(f.total_price) >= 200 THEN 'High Value' WHEN sum(f.total_price) >= 75 THEN 'Medium Value' ELSE 'Low Value' END AS segment_before
                 FROM (SELECT DISTINCT customer_id, transaction_date AS day FROM settled) d
                 JOIN fact f ON f.customer_id = d.customer_id AND f.transaction_date < d.day
                 GROUP BY d.customer_id, d.day) h
             ON h.customer_id = s.customer_id AND h.day = s.transaction_date
      LEFT JOIN (SELECT t.transaction_id, count(*) AS rated, CAST(sum(CAST(round(v.star_rating * 10) AS BIGINT)) AS BIGINT) AS tenths
                 FROM settled t JOIN s_reviews v ON v.franchise_id = t.franchise_id AND v.review_date < t.transaction_ts
                 WHERE v.star_rating IS NOT NULL GROUP BY t.transaction_id) r
             ON r.transaction_id = s.transaction_id)
