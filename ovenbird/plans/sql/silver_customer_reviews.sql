-- silver_customer_reviews
SELECT * FROM s_reviews
