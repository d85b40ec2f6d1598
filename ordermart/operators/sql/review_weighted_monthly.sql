-- Monthly review mean weighted by review rows, beside the mean of order means.
WITH dated AS (
    SELECT *, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month_start
    FROM fact_orders WHERE order_purchase_timestamp IS NOT NULL
), r AS (
    SELECT d.month_start, count(*) AS review_rows, count(v.review_score) AS scored_reviews,
           avg(v.review_score) AS review_weighted_avg
    FROM order_reviews v JOIN dated d ON v.order_id = d.order_id
    GROUP BY 1
), m AS (
    SELECT month_start, avg(avg_review_score) AS order_mean_avg FROM dated GROUP BY 1
)
SELECT r.month_start, r.review_rows, r.scored_reviews, r.review_weighted_avg, m.order_mean_avg
FROM r LEFT JOIN m ON r.month_start = m.month_start
