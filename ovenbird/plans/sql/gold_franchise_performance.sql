-- gold_franchise_performance
SELECT * FROM perf
