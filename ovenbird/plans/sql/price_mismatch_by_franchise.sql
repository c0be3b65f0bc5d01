-- price_mismatch_by_franchise
SELECT franchise_id,
       count(*) AS line_items,
       count(*) FILTER (WHERE has_price_mismatch) AS mismatched,
       CAST(coalesce(sum(total_price - quantity * unit_price) FILTER (WHERE has_price_mismatch), 0) AS BIGINT) AS mismatch_amount,
       CAST(count(*) FILTER (WHERE has_price_mismatch) AS DOUBLE) / count(*) AS mismatch_rate
FROM s_transactions GROUP BY franchise_id
