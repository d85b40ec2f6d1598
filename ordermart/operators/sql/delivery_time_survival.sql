-- Per state: share of orders still undelivered after each number of days (Kaplan-Meier).
WITH waits AS (
    SELECT c.customer_state, coalesce(o.order_status = 'delivered'
                                      AND o.order_delivered_customer_date < TIMESTAMP '2018-09-01', false) AS done,
           date_diff('day', o.order_purchase_timestamp::DATE,
                     CASE WHEN done THEN o.order_delivered_customer_date::DATE ELSE DATE '2018-09-01' END) AS day
    FROM shop_orders o
    LEFT JOIN order_customers c USING (customer_id)
    WHERE o.order_purchase_timestamp < TIMESTAMP '2018-09-01'
      AND coalesce(o.order_status, '') NOT IN ('canceled', 'unavailable')
      AND (o.order_delivered_customer_date IS NOT NULL OR coalesce(o.order_status, 'delivered') <> 'delivered')
),
days AS (
    SELECT customer_state, day, count(*) FILTER (done) AS delivered,
           sum(count(*)) OVER (PARTITION BY customer_state ORDER BY day DESC) AS at_risk
    FROM waits
    GROUP BY customer_state, day
)
SELECT customer_state, day, at_risk::BIGINT AS at_risk, delivered,
       product(1 - delivered / at_risk) OVER (PARTITION BY customer_state ORDER BY day) AS undelivered_share
FROM days
WHERE delivered > 0
