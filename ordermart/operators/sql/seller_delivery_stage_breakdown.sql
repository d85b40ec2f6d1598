-- Per seller state, month and stage: hours of all orders and of late ones.
WITH placed AS (
    SELECT DISTINCT f.order_id, s.seller_state,
           date_trunc('month', f.order_purchase_timestamp)::DATE AS month_start, f.is_late,
           f.approve_stage_hours, f.carrier_handoff_stage_hours, f.shipping_stage_hours
    FROM fact_orders f
    JOIN order_items i USING (order_id)
    LEFT JOIN sellers s USING (seller_id)
    WHERE f.order_purchase_timestamp IS NOT NULL
),
stages AS (
    SELECT seller_state, month_start, is_late, 'approve' AS stage, approve_stage_hours AS hours FROM placed
    UNION ALL
    SELECT seller_state, month_start, is_late, 'carrier_handoff', carrier_handoff_stage_hours FROM placed
    UNION ALL
    SELECT seller_state, month_start, is_late, 'shipping', shipping_stage_hours FROM placed
)
SELECT seller_state, month_start, stage, count(*) AS orders, count(hours) AS measured, avg(hours) AS avg_hours,
       count(*) FILTER (is_late = 1) AS late_orders, avg(hours) FILTER (is_late = 1) AS late_avg_hours
FROM stages
GROUP BY seller_state, month_start, stage
