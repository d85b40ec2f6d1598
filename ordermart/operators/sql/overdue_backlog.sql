-- Orders open on 2018-09-01 whose estimated delivery date has passed, with their stage.
SELECT order_id, order_status, CAST(order_estimated_delivery_date AS DATE) AS order_estimated_delivery_date,
       CAST(DATE '2018-09-01' - CAST(order_estimated_delivery_date AS DATE) AS INTEGER) AS days_overdue,
       CASE WHEN order_approved_at IS NULL OR order_approved_at >= TIMESTAMP '2018-09-01' THEN 'not_approved'
            WHEN order_delivered_carrier_date IS NULL OR order_delivered_carrier_date >= TIMESTAMP '2018-09-01'
                 THEN 'not_handed_to_carrier'
            ELSE 'in_transit' END AS stage
FROM shop_orders
WHERE order_purchase_timestamp < TIMESTAMP '2018-09-01'
  AND CAST(order_estimated_delivery_date AS DATE) < DATE '2018-09-01'
  AND (order_status IS NULL OR order_status NOT IN ('canceled', 'unavailable'))
  AND (order_delivered_customer_date IS NULL OR order_delivered_customer_date >= TIMESTAMP '2018-09-01')
