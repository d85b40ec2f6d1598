-- Delivered orders without a review within 30 days, due before 2018-09-01.
SELECT o.order_id, o.customer_id, o.order_delivered_customer_date + INTERVAL 720 HOUR AS review_due
FROM shop_orders o
WHERE o.order_status = 'delivered'
  AND o.order_delivered_customer_date + INTERVAL 720 HOUR < TIMESTAMP '2018-09-01'
  AND NOT EXISTS (
      SELECT 1 FROM order_reviews r
      WHERE r.order_id = o.order_id
        AND coalesce(r.review_creation_date <= o.order_delivered_customer_date + INTERVAL 720 HOUR, true))
