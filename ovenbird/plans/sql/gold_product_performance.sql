-- gold_product_performance
SELECT * FROM prod
