-- Per seller or product and order holding a line of it: order measures and the number of such lines.
WITH slices AS (
    SELECT 'seller' AS slice, seller_id AS slice_id, order_id FROM order_items
    UNION ALL
    SELECT 'product', product_id, order_id FROM order_items
),
counted AS (
    SELECT slice, slice_id, order_id, count(*) AS slice_lines FROM slices GROUP BY slice, slice_id, order_id
)
SELECT c.slice, c.slice_id, f.order_id, f.purchase_date, f.order_status, f.is_late, f.total_order_value,
       f.avg_review_score, c.slice_lines
FROM counted c
JOIN fact_orders f USING (order_id)
