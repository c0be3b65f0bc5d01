SELECT franchise_id, delay_band, late_lines, longest_delay_days, measured_lines FROM (
    SELECT franchise_id,
           CASE WHEN days >= 30 THEN '30+ days' WHEN days >= 7 THEN '7-29 days' WHEN days >= 1 THEN '1-6 days' END AS delay_band,
           count(*) AS late_lines, CAST(max(days) AS INTEGER) AS longest_delay_days,
           CAST(sum(count(*)) OVER (PARTITION BY franchise_id) AS BIGINT) AS measured_lines
    FROM (SELECT l.franchiseID AS franchise_id,
                 floor((epoch_us(a.arrived) - epoch_us(l.dateTime)) / 86400000000) AS days
          FROM (SELECT DISTINCT transactionID, franchiseID, dateTime FROM sales_transactions
                WHERE dateTime IS NOT NULL) l
          JOIN (SELECT transactionID, min(arrived_at) AS arrived FROM till_receipts GROUP BY ALL) a
            ON a.transactionID = l.transactionID)
    GROUP BY 1, 2)
WHERE delay_band IS NOT NULL
