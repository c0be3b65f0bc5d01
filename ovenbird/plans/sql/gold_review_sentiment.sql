-- gold_review_sentiment
SELECT * FROM rs
