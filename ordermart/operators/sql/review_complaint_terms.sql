-- Per word of reviews: reviews that use it and how often these have a low score.
WITH scored AS (
    SELECT DISTINCT ON (review_id, order_id) review_score <= 2 AS low,
           list_distinct(regexp_extract_all(
               lower(coalesce(review_comment_title, '') || ' ' || coalesce(review_comment_message, '')),
               '[\p{L}\p{M}]+')) AS terms
    FROM order_reviews
    WHERE review_score IS NOT NULL
),
overall AS (
    SELECT 100.0 * count(*) FILTER (low) / count(*) AS pct FROM scored WHERE len(terms) > 0
),
by_term AS (
    SELECT term, count(*) AS reviews, count(*) FILTER (low) AS low_reviews
    FROM (SELECT unnest(terms) AS term, low FROM scored)
    GROUP BY term
)
SELECT term, reviews, low_reviews, 100.0 * low_reviews / reviews AS low_score_pct,
       100.0 * low_reviews / reviews / nullif((SELECT pct FROM overall), 0) AS lift
FROM by_term
