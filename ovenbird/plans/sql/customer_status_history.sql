-- The state of every customer on every day, then runs of days with the same state.
SELECT customer_id, CAST(min(day) AS DATE) AS valid_from,
       CASE WHEN max(day) < DATE '2025-01-01' THEN CAST(max(day) AS DATE) END AS valid_to, customer_status, value_segment
FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY day)
                - row_number() OVER (PARTITION BY customer_id, customer_status, value_segment ORDER BY day) AS run
      FROM (SELECT c.customer_id, c.day,
                   CASE WHEN date_diff('day', max(f.transaction_date), c.day) <= 30 THEN 'Active' WHEN date_diff('day', max(f.transaction_date), c.day) <= 90 THEN 'At Risk' ELSE 'Churned' END AS customer_status,
                   CASE WHEN sum(f.total_price) >= 200 THEN 'High Value' WHEN sum(f.total_price) >= 75 THEN 'Medium Value' ELSE 'Low Value' END AS value_segment
            FROM (SELECT customer_id, CAST(unnest(generate_series(min(transaction_date), DATE '2025-01-01', INTERVAL 1 DAY)) AS DATE) AS day
                  FROM fact WHERE transaction_date <= DATE '2025-01-01' GROUP BY customer_id) c
            JOIN fact f ON f.customer_id = c.customer_id AND f.transaction_date <= c.day
            GROUP BY c.customer_id, c.day))
GROUP BY customer_id, customer_status, value_segment, run
