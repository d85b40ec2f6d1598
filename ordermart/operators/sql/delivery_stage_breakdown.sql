-- Per purchase month and stage: rows, measured rows, mean and 90th-percentile hours.
WITH long AS (
    SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month_start,
           unnest(['approve', 'carrier_handoff', 'shipping']) AS stage,
           unnest([approve_stage_hours, carrier_handoff_stage_hours, shipping_stage_hours]) AS hours
    FROM fact_orders WHERE order_purchase_timestamp IS NOT NULL
)
SELECT month_start, stage, count(*) AS orders, count(hours) AS measured, avg(hours) AS avg_hours,
       CAST(quantile_disc(hours, 0.9) AS BIGINT) AS p90_hours, count(*) - count(hours) AS unusable
FROM long GROUP BY 1, 2
