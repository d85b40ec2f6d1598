-- Per delay bucket: orders, scored reviews, mean score and share of scores <= 2.
SELECT f.delay_bucket, count(DISTINCT f.order_id) AS orders, count(r.review_score) AS reviews,
       avg(r.review_score) AS avg_score,
       CASE WHEN count(r.review_score) > 0
            THEN 100.0 * count(*) FILTER (WHERE r.review_score <= 2) / count(r.review_score) END AS low_score_pct
FROM fact_orders f LEFT JOIN order_reviews r ON f.order_id = r.order_id
GROUP BY 1
