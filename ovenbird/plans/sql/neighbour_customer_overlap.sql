-- Exact counts; estimates equal them as long as two franchises have few customers.
SELECT a.city, a.district, a.franchise_id AS franchise_a, b.franchise_id AS franchise_b,
       (SELECT count(*) FROM (SELECT customer_id FROM s_transactions WHERE franchise_id = a.franchise_id
                              INTERSECT SELECT customer_id FROM s_transactions WHERE franchise_id = b.franchise_id)) AS approx_shared,
       (SELECT count(DISTINCT customer_id) FROM s_transactions
        WHERE franchise_id = a.franchise_id OR franchise_id = b.franchise_id) AS approx_combined
FROM (SELECT DISTINCT city, district, franchise_id FROM s_franchises) a
JOIN (SELECT DISTINCT city, district, franchise_id FROM s_franchises) b
     ON a.city = b.city AND a.district = b.district AND a.franchise_id < b.franchise_id
