-- One row per seller: orders, revenue, on-time rate, mean review and distinct persons.
WITH lines AS (
    SELECT i.seller_id, i.order_id, i.price, f.order_status, f.is_late, f.avg_review_score,
           f.customer_unique_id
    FROM order_items i JOIN fact_orders f ON i.order_id = f.order_id
), per_order AS (
    SELECT seller_id, order_id, any_value(order_status) AS order_status, any_value(is_late) AS is_late,
           any_value(avg_review_score) AS avg_review_score
    FROM lines GROUP BY 1, 2
), a AS (
    SELECT seller_id, count(DISTINCT order_id) AS orders, sum(price) AS revenue,
           count(DISTINCT customer_unique_id) AS customers
    FROM lines GROUP BY 1
), b AS (
    SELECT seller_id, count(*) FILTER (WHERE order_status = 'delivered') AS delivered,
           count(*) FILTER (WHERE order_status = 'delivered' AND is_late = 0) AS on_time,
           avg(avg_review_score) AS avg_review
    FROM per_order GROUP BY 1
)
SELECT s.seller_id, s.seller_state, coalesce(a.orders, 0) AS orders, CAST(a.revenue AS DOUBLE) AS revenue,
       coalesce(b.delivered, 0) AS delivered,
       CASE WHEN b.delivered > 0 THEN 100.0 * b.on_time / b.delivered END AS on_time_pct,
       b.avg_review, coalesce(a.customers, 0) AS customers
FROM sellers s LEFT JOIN a ON s.seller_id = a.seller_id LEFT JOIN b ON s.seller_id = b.seller_id
