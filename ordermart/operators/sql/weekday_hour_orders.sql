-- Orders and GMV by weekday (1 = Sunday) and hour of purchase.
SELECT CAST(dayofweek(order_purchase_timestamp) + 1 AS INTEGER) AS day_of_week,
       CAST(hour(order_purchase_timestamp) AS INTEGER) AS hour,
       count(*) AS orders, CAST(sum(CAST(total_order_value AS DECIMAL(38, 2))) AS DOUBLE) AS gmv
FROM fact_orders WHERE order_purchase_timestamp IS NOT NULL
GROUP BY 1, 2
