-- silver_transactions
SELECT * FROM s_transactions
