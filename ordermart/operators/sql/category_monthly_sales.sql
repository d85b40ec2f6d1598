-- Per category and purchase month: lines, orders, revenue, freight and mean line price.
SELECT l.product_category,
       CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month_start,
       count(*) AS lines, count(DISTINCT l.order_id) AS orders,
       CAST(sum(l.price) AS DOUBLE) AS revenue, CAST(sum(l.freight_value) AS DOUBLE) AS freight,
       avg(CAST(l.price AS DOUBLE)) AS avg_price
FROM fact_order_items l JOIN shop_orders o ON l.order_id = o.order_id
WHERE o.order_purchase_timestamp IS NOT NULL
GROUP BY 1, 2
