-- gold_dim_franchises
SELECT * FROM dim_franchises
