-- Per seller: share of lines handed to the carrier after the shipping limit.
SELECT i.seller_id, count(*) AS measured_lines,
       count(*) FILTER (WHERE o.order_delivered_carrier_date > i.shipping_limit_date) AS late_handoffs,
       100.0 * count(*) FILTER (WHERE o.order_delivered_carrier_date > i.shipping_limit_date) / count(*) AS late_handoff_pct,
       avg(date_sub('hour', i.shipping_limit_date, o.order_delivered_carrier_date))
           FILTER (WHERE o.order_delivered_carrier_date > i.shipping_limit_date) AS avg_hours_late
FROM order_items i JOIN shop_orders o ON i.order_id = o.order_id
WHERE i.shipping_limit_date IS NOT NULL AND o.order_delivered_carrier_date IS NOT NULL
GROUP BY 1
