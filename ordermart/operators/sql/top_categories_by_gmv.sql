-- Per purchase year, categories ranked in the top ten by line revenue (ties share a rank).
WITH rev AS (
    SELECT CAST(year(o.order_purchase_timestamp) AS INTEGER) AS year, l.product_category,
           sum(l.price) AS revenue
    FROM fact_order_items l JOIN shop_orders o ON l.order_id = o.order_id
    WHERE o.order_purchase_timestamp IS NOT NULL
    GROUP BY 1, 2
    HAVING sum(l.price) IS NOT NULL
), ranked AS (
    SELECT *, CAST(rank() OVER (PARTITION BY year ORDER BY revenue DESC) AS INTEGER) AS rank FROM rev
)
SELECT year, product_category, CAST(revenue AS DOUBLE) AS revenue, rank FROM ranked WHERE rank <= 10
