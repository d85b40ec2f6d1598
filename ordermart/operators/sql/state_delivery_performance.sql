-- Per customer state and purchase month over delivered orders: on-time % and mean days.
SELECT customer_state, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month_start,
       count(*) AS delivered_orders,
       round(100.0 * count(*) FILTER (WHERE is_late = 0) / count(*), 2) AS on_time_pct,
       avg(days_to_deliver_actual) AS avg_days_actual, avg(days_promised) AS avg_days_promised,
       avg(delay_days) AS avg_delay_days
FROM fact_orders
WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
  AND order_purchase_timestamp IS NOT NULL
GROUP BY 1, 2
