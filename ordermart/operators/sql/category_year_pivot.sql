-- Line revenue per category, one column per purchase year 2016-2018, and the total.
WITH dated AS (
    SELECT l.product_category, year(o.order_purchase_timestamp) AS y, l.price
    FROM fact_order_items l JOIN shop_orders o ON l.order_id = o.order_id
    WHERE year(o.order_purchase_timestamp) IN (2016, 2017, 2018)
)
SELECT product_category,
       CAST(sum(price) FILTER (WHERE y = 2016) AS DOUBLE) AS revenue_2016,
       CAST(sum(price) FILTER (WHERE y = 2017) AS DOUBLE) AS revenue_2017,
       CAST(sum(price) FILTER (WHERE y = 2018) AS DOUBLE) AS revenue_2018,
       CAST(sum(price) AS DOUBLE) AS total_revenue
FROM dated GROUP BY product_category
