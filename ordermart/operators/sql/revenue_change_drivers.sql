-- Each month's change in line revenue by volume, category mix and price.
WITH sold AS (
    SELECT date_trunc('month', o.order_purchase_timestamp)::DATE AS month_start,
           coalesce(n.product_category_name_english, p.product_category_name, 'unknown') AS category,
           count(*)::DOUBLE AS lines, avg(i.price)::DOUBLE AS price
    FROM order_items i
    JOIN shop_orders o USING (order_id)
    LEFT JOIN products p USING (product_id)
    LEFT JOIN category_names n USING (product_category_name)
    WHERE i.price IS NOT NULL AND o.order_purchase_timestamp IS NOT NULL
    GROUP BY 1, 2
),
months AS (
    SELECT month_start, sum(lines) AS lines, sum(lines * price) AS revenue FROM sold GROUP BY month_start
),
pairs AS (
    SELECT b.month_start, a.month_start AS before, b.revenue, a.revenue AS prev_revenue,
           b.lines AS lines, a.lines AS lines0
    FROM months b
    JOIN months a ON a.month_start = b.month_start - INTERVAL 1 MONTH
),
categories AS (
    SELECT m.*, c.category, coalesce(b.lines, 0) AS n, coalesce(a.lines, 0) AS n0,
           b.price AS p, coalesce(a.price, b.price) AS p0
    FROM pairs m
    CROSS JOIN (SELECT DISTINCT category FROM sold) c
    LEFT JOIN sold b ON b.month_start = m.month_start AND b.category = c.category
    LEFT JOIN sold a ON a.month_start = m.before AND a.category = c.category
)
SELECT month_start, revenue, prev_revenue, (lines - lines0) * prev_revenue / lines0 AS volume_effect,
       sum((n - n0 * lines / lines0) * p0) AS mix_effect, coalesce(sum(n * (p - p0)), 0) AS price_effect
FROM categories
GROUP BY month_start, revenue, prev_revenue, lines, lines0
