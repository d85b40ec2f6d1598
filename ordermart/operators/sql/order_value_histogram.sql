-- Orders by bands of order value with count, GMV and share of all fact rows.
WITH banded AS (
    SELECT CASE WHEN total_order_value IS NULL THEN 'no_items'
                WHEN total_order_value < 50 THEN '0-50'
                WHEN total_order_value < 100 THEN '50-100'
                WHEN total_order_value < 200 THEN '100-200'
                WHEN total_order_value < 500 THEN '200-500'
                WHEN total_order_value < 1000 THEN '500-1000'
                ELSE '1000+' END AS band,
           CAST(total_order_value AS DECIMAL(38, 2)) AS v
    FROM fact_orders
)
SELECT band, count(*) AS orders, CAST(sum(v) AS DOUBLE) AS gmv,
       100.0 * count(*) / sum(count(*)) OVER () AS share_pct
FROM banded GROUP BY band
