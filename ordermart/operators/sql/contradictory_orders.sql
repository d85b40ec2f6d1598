-- Orders the fact drops: no delivery time while marked delivered or without status.
SELECT order_id, order_status, order_purchase_timestamp,
       CASE WHEN order_status IS NULL THEN 'null_status_without_time'
            ELSE 'delivered_without_time' END AS reason
FROM shop_orders
WHERE order_delivered_customer_date IS NULL
  AND (order_status IS NULL OR order_status = 'delivered')
