-- top_customers_by_country
SELECT customer_country, CAST(position AS INTEGER) AS position, customer_id, customer_name,
       lifetime_value, total_orders FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_country
                                 ORDER BY lifetime_value DESC NULLS LAST, customer_id ASC NULLS LAST) AS position
    FROM ltv)
WHERE position <= 10
