-- customer_duplicate_report
SELECT customerID AS customer_id,
       count(*) AS raw_rows,
       count(DISTINCT (customerID, first_name, last_name, email_address, phone_number, address, city,
                       state, country, continent, postal_zip_code, gender, customer_loyalty_score)) AS distinct_rows,
       count(DISTINCT lower(trim(email_address, ' '))) AS distinct_emails
FROM sales_customers
WHERE customerID IS NOT NULL
GROUP BY customerID
HAVING count(*) > 1
