-- Persons with two or more orders: first two orders and the days between them.
WITH po AS (
    SELECT c.customer_unique_id, o.order_id, o.order_purchase_timestamp,
           row_number() OVER (PARTITION BY c.customer_unique_id
                              ORDER BY o.order_purchase_timestamp, o.order_id) AS rn,
           count(*) OVER (PARTITION BY c.customer_unique_id) AS orders
    FROM shop_orders o JOIN order_customers c ON o.customer_id = c.customer_id
    WHERE o.order_purchase_timestamp IS NOT NULL
)
SELECT a.customer_unique_id, a.order_id AS first_order_id, b.order_id AS second_order_id,
       CAST(CAST(b.order_purchase_timestamp AS DATE) - CAST(a.order_purchase_timestamp AS DATE) AS INTEGER) AS gap_days,
       a.orders
FROM po a JOIN po b ON a.customer_unique_id = b.customer_unique_id AND a.rn = 1 AND b.rn = 2
