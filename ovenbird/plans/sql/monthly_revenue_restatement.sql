SELECT franchise_id, sales_month,
       CAST(sum(CASE WHEN receipts = 0 THEN coalesce(total_price, 0)
                     WHEN known = 0 THEN 0 ELSE coalesce(closing_total, 0) END) AS BIGINT) AS revenue_at_close,
       CAST(sum(coalesce(total_price, 0)) AS BIGINT) AS revenue_now,
       count(*) FILTER (WHERE receipts > 0 AND known = 0) AS late_lines,
       count(*) FILTER (WHERE known > 0 AND closing_total IS DISTINCT FROM total_price) AS corrected_lines
FROM (
    SELECT s.transaction_id, s.franchise_id, s.total_price,
           CAST(date_trunc('month', s.transaction_date) AS DATE) AS sales_month,
           count(r.receipt_id) AS receipts,
           count(r.receipt_id) FILTER (WHERE timezone('UTC', r.arrived_at) <= date_trunc('month', s.transaction_date) + INTERVAL 1 MONTH + INTERVAL 6 HOUR) AS known,
           (array_agg(r.totalPrice ORDER BY r.arrived_at DESC, r.receipt_id DESC) FILTER (WHERE timezone('UTC', r.arrived_at) <= date_trunc('month', s.transaction_date) + INTERVAL 1 MONTH + INTERVAL 6 HOUR))[1] AS closing_total
    FROM settled s LEFT JOIN till_receipts r ON r.transactionID = s.transaction_id
    WHERE s.transaction_date IS NOT NULL
    GROUP BY ALL)
GROUP BY ALL
