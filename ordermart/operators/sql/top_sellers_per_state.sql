-- Within each seller state, the five sellers with the most distinct orders.
WITH per_seller AS (
    SELECT i.seller_id, s.seller_state, count(DISTINCT i.order_id) AS orders, sum(i.price) AS revenue
    FROM order_items i JOIN sellers s ON i.seller_id = s.seller_id
    GROUP BY 1, 2
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY seller_state
                                      ORDER BY orders DESC, revenue DESC NULLS LAST, seller_id) AS INTEGER) AS rank
    FROM per_seller
)
SELECT seller_state, seller_id, orders, CAST(revenue AS DOUBLE) AS revenue, rank FROM ranked WHERE rank <= 5
