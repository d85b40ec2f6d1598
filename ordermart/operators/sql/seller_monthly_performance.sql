-- Per seller and purchase month: lines, orders, revenue, freight, late share, mean review.
WITH lines AS (
    SELECT l.seller_id, CAST(date_trunc('month', f.order_purchase_timestamp) AS DATE) AS month_start,
           l.order_id, l.price, l.freight_value, f.order_status, f.is_late, f.avg_review_score
    FROM fact_order_items l JOIN fact_orders f ON l.order_id = f.order_id
    WHERE f.order_purchase_timestamp IS NOT NULL
), per_order AS (
    SELECT seller_id, month_start, order_id, any_value(order_status) AS order_status,
           any_value(is_late) AS is_late, any_value(avg_review_score) AS avg_review_score
    FROM lines GROUP BY 1, 2, 3
), line_totals AS (
    SELECT seller_id, month_start, count(*) AS lines, count(DISTINCT order_id) AS orders,
           sum(price) AS revenue, sum(freight_value) AS freight
    FROM lines GROUP BY 1, 2
), order_totals AS (
    SELECT seller_id, month_start,
           count(*) FILTER (WHERE order_status = 'delivered') AS delivered_orders,
           count(*) FILTER (WHERE order_status = 'delivered' AND is_late = 1) AS late_orders,
           avg(avg_review_score) AS avg_review
    FROM per_order GROUP BY 1, 2
)
SELECT t.seller_id, t.month_start, t.lines, t.orders, CAST(t.revenue AS DOUBLE) AS revenue,
       CAST(t.freight AS DOUBLE) AS freight, o.delivered_orders, o.late_orders,
       CASE WHEN o.delivered_orders > 0 THEN 100.0 * o.late_orders / o.delivered_orders END AS late_pct,
       o.avg_review
FROM line_totals t JOIN order_totals o ON t.seller_id = o.seller_id AND t.month_start = o.month_start
