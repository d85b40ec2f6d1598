-- Orders per purchase month and delay bucket with the share of the month.
WITH c AS (
    SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month_start,
           delay_bucket, count(*) AS orders
    FROM fact_orders WHERE order_purchase_timestamp IS NOT NULL
    GROUP BY 1, 2
)
SELECT month_start, delay_bucket, orders,
       100.0 * orders / sum(orders) OVER (PARTITION BY month_start) AS share_pct
FROM c
