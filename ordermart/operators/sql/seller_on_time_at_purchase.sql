-- Per order and seller: the seller's deliveries known at the purchase, and how many were on time.
WITH sold AS (
    SELECT DISTINCT i.order_id, i.seller_id, o.order_purchase_timestamp, o.order_delivered_customer_date AS arrived,
           coalesce(o.order_status = 'delivered', false) AS delivered,
           coalesce(o.order_delivered_customer_date::DATE > o.order_estimated_delivery_date::DATE, false) AS late
    FROM order_items i
    JOIN shop_orders o USING (order_id)
)
SELECT s.order_id, s.seller_id, s.order_purchase_timestamp, count(d.order_id) AS known_deliveries,
       100.0 * count(*) FILTER (NOT d.late) / nullif(count(d.order_id), 0) AS on_time_pct
FROM sold s
LEFT JOIN sold d ON d.seller_id = s.seller_id AND d.delivered AND d.arrived < s.order_purchase_timestamp
WHERE s.order_purchase_timestamp IS NOT NULL
GROUP BY s.order_id, s.seller_id, s.order_purchase_timestamp
