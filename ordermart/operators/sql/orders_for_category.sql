-- Per category and order holding a line of it: order measures and the category's lines.
SELECT l.product_category AS category, f.order_id, f.purchase_date, f.order_status,
       f.total_order_value, f.avg_review_score, count(*) AS category_lines
FROM fact_order_items l JOIN fact_orders f ON l.order_id = f.order_id
GROUP BY l.product_category, f.order_id, f.purchase_date, f.order_status, f.total_order_value,
         f.avg_review_score
