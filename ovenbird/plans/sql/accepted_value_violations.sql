-- accepted_value_violations
SELECT 'silver_customers' AS model, 'gender' AS column_name, CAST(gender AS VARCHAR) AS bad_value, count(*) AS occurrences FROM s_customers WHERE gender IS NOT NULL AND CAST(gender AS VARCHAR) NOT IN ('Female', 'Male', 'Unknown') GROUP BY 3
UNION ALL SELECT 'silver_transactions' AS model, 'has_price_mismatch' AS column_name, CAST(has_price_mismatch AS VARCHAR) AS bad_value, count(*) AS occurrences FROM s_transactions WHERE has_price_mismatch IS NOT NULL AND CAST(has_price_mismatch AS VARCHAR) NOT IN ('true', 'false') GROUP BY 3
UNION ALL SELECT 'silver_customer_reviews' AS model, 'sentiment_bucket' AS column_name, CAST(sentiment_bucket AS VARCHAR) AS bad_value, count(*) AS occurrences FROM s_reviews WHERE sentiment_bucket IS NOT NULL AND CAST(sentiment_bucket AS VARCHAR) NOT IN ('Positive', 'Neutral', 'Negative', 'Unrated') GROUP BY 3
UNION ALL SELECT 'gold_customer_ltv' AS model, 'customer_status' AS column_name, CAST(customer_status AS VARCHAR) AS bad_value, count(*) AS occurrences FROM ltv WHERE customer_status IS NOT NULL AND CAST(customer_status AS VARCHAR) NOT IN ('Active', 'At Risk', 'Churned') GROUP BY 3
UNION ALL SELECT 'gold_customer_ltv' AS model, 'value_segment' AS column_name, CAST(value_segment AS VARCHAR) AS bad_value, count(*) AS occurrences FROM ltv WHERE value_segment IS NOT NULL AND CAST(value_segment AS VARCHAR) NOT IN ('High Value', 'Medium Value', 'Low Value') GROUP BY 3
UNION ALL SELECT 'gold_review_sentiment' AS model, 'reputation_tier' AS column_name, CAST(reputation_tier AS VARCHAR) AS bad_value, count(*) AS occurrences FROM rs WHERE reputation_tier IS NOT NULL AND CAST(reputation_tier AS VARCHAR) NOT IN ('Strong Reputation', 'Mixed Reputation', 'Poor Reputation', 'No Reviews') GROUP BY 3
