-- GMV and orders by year, quarter and month with subtotals and a grand total.
SELECT CASE grouping(year, quarter, month) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter'
            WHEN 3 THEN 'year' ELSE 'total' END AS level,
       year, quarter, month, count(*) AS orders,
       CAST(sum(v) AS DOUBLE) AS gmv
FROM (
    SELECT CAST(year(order_purchase_timestamp) AS INTEGER) AS year,
           CAST(quarter(order_purchase_timestamp) AS INTEGER) AS quarter,
           CAST(month(order_purchase_timestamp) AS INTEGER) AS month,
           CAST(total_order_value AS DECIMAL(38, 2)) AS v
    FROM fact_orders WHERE order_purchase_timestamp IS NOT NULL
)
GROUP BY ROLLUP (year, quarter, month)
