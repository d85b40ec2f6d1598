-- Distinct persons who bought in each span of months.
WITH bought AS (
    SELECT DISTINCT date_trunc('month', o.order_purchase_timestamp)::DATE AS month, c.customer_unique_id
    FROM shop_orders o
    LEFT JOIN order_customers c USING (customer_id)
    WHERE o.order_purchase_timestamp IS NOT NULL
      AND (o.order_delivered_customer_date IS NOT NULL OR coalesce(o.order_status, 'delivered') <> 'delivered')
),
months AS (SELECT DISTINCT month FROM bought)
SELECT a.month AS first_month, z.month AS last_month, count(DISTINCT b.customer_unique_id) AS unique_customers
FROM months a
JOIN months z ON a.month <= z.month
JOIN bought b ON b.month BETWEEN a.month AND z.month
GROUP BY a.month, z.month
