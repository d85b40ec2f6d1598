-- Pairs of distinct products in the same orders with support, confidence and lift.
WITH baskets AS (SELECT DISTINCT order_id, product_id FROM order_items),
n AS (SELECT count(DISTINCT order_id) AS n FROM baskets),
per_product AS (SELECT product_id, count(*) AS orders FROM baskets GROUP BY 1),
pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders
    FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
    GROUP BY 1, 2 HAVING count(*) >= 2
)
SELECT p.product_a, p.product_b, p.pair_orders, pa.orders AS orders_a, pb.orders AS orders_b,
       p.pair_orders / pa.orders AS confidence_a_to_b,
       p.pair_orders * n.n / (pa.orders * pb.orders) AS lift
FROM pairs p JOIN per_product pa ON p.product_a = pa.product_id
JOIN per_product pb ON p.product_b = pb.product_id CROSS JOIN n
