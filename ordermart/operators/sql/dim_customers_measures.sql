-- Customer dimension without the representative address (which row supplies it is open).
WITH line_value AS (
    SELECT order_id, sum(price + freight_value) AS v FROM order_items GROUP BY order_id
)
SELECT c.customer_unique_id,
       count(DISTINCT o.order_id) AS total_orders,
       min(CAST(o.order_purchase_timestamp AS DATE)) AS first_order_date,
       max(CAST(o.order_purchase_timestamp AS DATE)) AS last_order_date,
       CAST(sum(l.v) AS DOUBLE) AS lifetime_value,
       CAST(CASE WHEN count(DISTINCT o.order_id) > 1 THEN 1 ELSE 0 END AS BIGINT) AS is_repeat_customer
FROM order_customers c
LEFT JOIN shop_orders o ON c.customer_id = o.customer_id
LEFT JOIN line_value l ON o.order_id = l.order_id
GROUP BY c.customer_unique_id
