-- transaction_preview
SELECT * FROM s_transactions
ORDER BY transaction_id ASC NULLS LAST, customer_id ASC NULLS LAST, franchise_id ASC NULLS LAST,
         transaction_ts ASC NULLS LAST, transaction_date ASC NULLS LAST, product ASC NULLS LAST,
         quantity ASC NULLS LAST, unit_price ASC NULLS LAST, total_price ASC NULLS LAST,
         payment_method ASC NULLS LAST, card_number_masked ASC NULLS LAST, has_price_mismatch ASC NULLS LAST
LIMIT 5
