-- review_sentiment_monthly
SELECT franchise_id,
       timezone('UTC', CAST(date_trunc('month', CAST(timezone('UTC', review_date) AS DATE)) AS TIMESTAMP)) AS review_month,
       count(*) AS reviews,
       count(*) FILTER (WHERE sentiment_bucket = 'Positive') AS positive,
       count(*) FILTER (WHERE sentiment_bucket = 'Neutral') AS neutral,
       count(*) FILTER (WHERE sentiment_bucket = 'Negative') AS negative,
       count(*) FILTER (WHERE sentiment_bucket = 'Unrated') AS unrated,
       CASE WHEN count(star_rating) = 0 THEN NULL
            ELSE CAST((200 * sum(CAST(round(star_rating * 10) AS BIGINT)) + 10 * count(star_rating)) // (20 * count(star_rating)) AS DOUBLE) / 100 END AS avg_star_rating
FROM s_reviews GROUP BY ALL
