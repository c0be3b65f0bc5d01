-- gold_dim_customers
SELECT customer_id, full_name, first_name, last_name, email_address, phone_number,
       city, state, country, continent, postal_zip_code, gender
FROM s_customers
