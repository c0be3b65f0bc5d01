-- transaction_rejects
SELECT *,
       CASE WHEN transactionID IS NULL THEN 'null_transaction_id'
            WHEN customerID IS NULL THEN 'null_customer_id'
            WHEN franchiseID IS NULL THEN 'null_franchise_id'
            WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity'
            WHEN unitPrice IS NULL OR unitPrice < 0 THEN 'bad_unit_price' END AS reject_reason
FROM sales_transactions
WHERE transactionID IS NULL OR customerID IS NULL OR franchiseID IS NULL
   OR quantity IS NULL OR quantity <= 0 OR unitPrice IS NULL OR unitPrice < 0
