-- Every word of every review is joined back to the reviews that hold it.
, r AS (SELECT row_number() OVER () AS n, * FROM (
          SELECT DISTINCT * FROM s_reviews WHERE franchise_id IS NOT NULL AND review_text IS NOT NULL)),
w AS (SELECT DISTINCT n, franchise_id, sentiment_bucket, lower(unnest(regexp_extract_all(review_text, '\p{L}+'))) AS word FROM r),
p AS (SELECT word, count(*) / (SELECT count(*) FROM r WHERE sentiment_bucket = 'Positive') AS share
      FROM w WHERE sentiment_bucket = 'Positive' GROUP BY word),
s AS (SELECT w.franchise_id, w.word, count(*) AS negative_reviews,
             count(*) / (SELECT count(*) FROM r WHERE r.franchise_id = w.franchise_id AND sentiment_bucket = 'Negative') AS negative_share,
             coalesce(any_value(p.share), 0) AS positive_share
      FROM w LEFT JOIN p ON p.word = w.word WHERE sentiment_bucket = 'Negative' GROUP BY w.franchise_id, w.word)
SELECT franchise_id, CAST(row_number() OVER (PARTITION BY franchise_id ORDER BY negative_reviews DESC, positive_share, word) AS INTEGER) AS word_rank,
       word, negative_reviews, negative_share, positive_share
FROM s WHERE negative_reviews >= 2 AND negative_share >= 2 * positive_share
QUALIFY word_rank <= 10
