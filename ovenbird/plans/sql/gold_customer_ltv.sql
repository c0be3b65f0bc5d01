-- gold_customer_ltv
SELECT * FROM ltv
