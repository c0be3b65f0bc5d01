-- rating_distribution
SELECT star_rating, any_value(sentiment_bucket) AS sentiment_bucket, count(*) AS reviews,
       CAST((200 * 100 * count(*) + (SELECT count(*) FROM s_reviews)) // (2 * (SELECT count(*) FROM s_reviews)) AS DOUBLE) / 100 AS share
FROM s_reviews GROUP BY star_rating
