-- Per category and month: orders, their reviews, mean score and share of low scores.
WITH placed AS (
    SELECT DISTINCT o.order_id, date_trunc('month', o.order_purchase_timestamp)::DATE AS month_start,
           coalesce(n.product_category_name_english, p.product_category_name, 'unknown') AS product_category
    FROM shop_orders o
    JOIN order_items i USING (order_id)
    LEFT JOIN products p USING (product_id)
    LEFT JOIN category_names n USING (product_category_name)
    WHERE o.order_purchase_timestamp IS NOT NULL
      AND (o.order_delivered_customer_date IS NOT NULL OR coalesce(o.order_status, 'delivered') <> 'delivered')
)
SELECT product_category, month_start, count(DISTINCT order_id) AS orders, count(review_score) AS reviews,
       avg(review_score) AS avg_score,
       100.0 * count(*) FILTER (review_score <= 2) / nullif(count(review_score), 0) AS low_score_pct
FROM placed
LEFT JOIN order_reviews r USING (order_id)
GROUP BY product_category, month_start
