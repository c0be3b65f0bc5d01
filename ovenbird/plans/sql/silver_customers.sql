-- silver_customers
SELECT * FROM s_customers
