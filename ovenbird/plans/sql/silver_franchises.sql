-- silver_franchises
SELECT * FROM s_franchises
