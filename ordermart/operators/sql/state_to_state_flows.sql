-- Seller state x customer state: lines, orders, revenue and mean freight.
SELECT s.seller_state, c.customer_state, count(*) AS lines, count(DISTINCT i.order_id) AS orders,
       CAST(sum(i.price) AS DOUBLE) AS revenue, avg(CAST(i.freight_value AS DOUBLE)) AS avg_freight
FROM order_items i
LEFT JOIN sellers s ON i.seller_id = s.seller_id
LEFT JOIN shop_orders o ON i.order_id = o.order_id
LEFT JOIN order_customers c ON o.customer_id = c.customer_id
GROUP BY 1, 2
