-- Per payment type and purchase month: rows, orders, value and mean installments.
SELECT p.payment_type, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month_start,
       count(*) AS payments, count(DISTINCT p.order_id) AS orders,
       CAST(sum(p.payment_value) AS DOUBLE) AS value, avg(p.payment_installments) AS avg_installments
FROM order_payments p JOIN shop_orders o ON p.order_id = o.order_id
WHERE o.order_purchase_timestamp IS NOT NULL
GROUP BY 1, 2
