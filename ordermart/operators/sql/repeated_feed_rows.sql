-- Groups of exactly repeated rows (all columns equal, NULLs equal) in the child feeds.
SELECT 'order_items' AS table_name, order_id, count(*) AS copies FROM order_items
GROUP BY order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value HAVING count(*) > 1
UNION ALL
SELECT 'order_payments', order_id, count(*) FROM order_payments
GROUP BY order_id, payment_sequential, payment_type, payment_installments, payment_value HAVING count(*) > 1
UNION ALL
SELECT 'order_reviews', order_id, count(*) FROM order_reviews
GROUP BY review_id, order_id, review_score, review_comment_title, review_comment_message, review_creation_date, review_answer_timestamp HAVING count(*) > 1
