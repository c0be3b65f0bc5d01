-- Every day of every customer is tried as the day of churn.
SELECT customer_country, day, at_risk, churned,
       product(1 - churned / at_risk) OVER (PARTITION BY customer_country ORDER BY day) AS survival
FROM (SELECT customer_country, day, CAST(sum(leaving) OVER (PARTITION BY customer_country ORDER BY day DESC) AS BIGINT) AS at_risk, churned
      FROM (SELECT c.country AS customer_country, CAST(coalesce(l.ended, DATE '2025-01-01') - l.first AS INTEGER) AS day,
                   count(*) AS leaving, count(l.ended) AS churned
            FROM (SELECT b.customer_id, b.first, min(d.day) AS ended
                  FROM (SELECT customer_id, min(transaction_date) AS first FROM s_transactions
                        WHERE transaction_date <= DATE '2025-01-01' GROUP BY customer_id) b
                  LEFT JOIN (SELECT DISTINCT customer_id, transaction_date + 91 AS day FROM s_transactions t
                             WHERE transaction_date + 91 <= DATE '2025-01-01'
                               AND NOT EXISTS (SELECT 1 FROM s_transactions o WHERE o.customer_id = t.customer_id
                                               AND o.transaction_date > t.transaction_date AND o.transaction_date <= t.transaction_date + 91)) d
                         ON d.customer_id = b.customer_id
                  GROUP BY b.customer_id, b.first) l
            LEFT JOIN s_customers c ON c.customer_id = l.customer_id
            GROUP BY ALL))
WHERE churned > 0
