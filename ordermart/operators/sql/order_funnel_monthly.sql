-- Order funnel per purchase month with conversion rates.
SELECT *, 100.0 * approved / placed AS approved_pct, 100.0 * carrier / placed AS carrier_pct,
       100.0 * delivered / placed AS delivered_pct
FROM (
    SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month_start,
           count(*) AS placed, count(order_approved_at) AS approved,
           count(order_delivered_carrier_date) AS carrier,
           count(order_delivered_customer_date) AS delivered,
           count(*) FILTER (WHERE order_status IN ('canceled', 'unavailable')) AS canceled
    FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1
)
