-- Lines whose order is not in the order fact, with the reason.
SELECT i.order_id, i.order_item_id, i.price, i.freight_value,
       i.price + i.freight_value AS total_item_value,
       CASE WHEN o.order_id IS NULL THEN 'order_unknown' ELSE 'order_dropped' END AS reason
FROM order_items i
LEFT JOIN shop_orders o ON i.order_id = o.order_id
WHERE o.order_id IS NULL
   OR (o.order_delivered_customer_date IS NULL
       AND (o.order_status IS NULL OR o.order_status = 'delivered'))
