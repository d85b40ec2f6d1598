-- Monthly aggregate over the order fact (rows with a purchase time).
SELECT strftime(month_start, '%Y-%m') AS year_month, *
FROM (
    SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month_start,
           count(*) AS total_orders,
           count(*) FILTER (WHERE order_status = 'delivered') AS delivered_orders,
           count(*) FILTER (WHERE order_status = 'canceled') AS canceled_orders,
           CAST(sum(CAST(total_order_value AS DECIMAL(38, 2))) AS DOUBLE) AS gmv,
           avg(total_order_value) AS avg_order_value,
           round(100.0 * count(*) FILTER (WHERE order_status = 'delivered' AND is_late = 0)
                 / nullif(count(*) FILTER (WHERE order_status = 'delivered'), 0), 2) AS on_time_pct,
           avg(avg_review_score) AS avg_review,
           count(DISTINCT customer_unique_id) AS unique_customers
    FROM fact_orders
    WHERE order_purchase_timestamp IS NOT NULL
    GROUP BY 1
)
ORDER BY year_month
