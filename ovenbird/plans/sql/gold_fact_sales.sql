-- gold_fact_sales
SELECT * FROM fact
