-- Failing rows per raw table and named data-quality check.
SELECT table_name, check_name, CAST(failing_rows AS BIGINT) AS failing_rows FROM (
SELECT 'shop_orders' AS table_name, 'repeated_row' AS check_name, coalesce(sum(c - 1), 0) AS failing_rows
FROM (SELECT count(*) AS c FROM shop_orders GROUP BY order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date)
UNION ALL
SELECT 'order_customers' AS table_name, 'repeated_row' AS check_name, coalesce(sum(c - 1), 0) AS failing_rows
FROM (SELECT count(*) AS c FROM order_customers GROUP BY customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state)
UNION ALL
SELECT 'order_items' AS table_name, 'repeated_row' AS check_name, coalesce(sum(c - 1), 0) AS failing_rows
FROM (SELECT count(*) AS c FROM order_items GROUP BY order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value)
UNION ALL
SELECT 'order_payments' AS table_name, 'repeated_row' AS check_name, coalesce(sum(c - 1), 0) AS failing_rows
FROM (SELECT count(*) AS c FROM order_payments GROUP BY order_id, payment_sequential, payment_type, payment_installments, payment_value)
UNION ALL
SELECT 'order_reviews' AS table_name, 'repeated_row' AS check_name, coalesce(sum(c - 1), 0) AS failing_rows
FROM (SELECT count(*) AS c FROM order_reviews GROUP BY review_id, order_id, review_score, review_comment_title, review_comment_message, review_creation_date, review_answer_timestamp)
UNION ALL
SELECT 'products' AS table_name, 'repeated_row' AS check_name, coalesce(sum(c - 1), 0) AS failing_rows
FROM (SELECT count(*) AS c FROM products GROUP BY product_id, product_category_name, product_name_length, product_description_length, product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm)
UNION ALL
SELECT 'sellers' AS table_name, 'repeated_row' AS check_name, coalesce(sum(c - 1), 0) AS failing_rows
FROM (SELECT count(*) AS c FROM sellers GROUP BY seller_id, seller_zip_code_prefix, seller_city, seller_state)
UNION ALL
SELECT 'geolocation' AS table_name, 'repeated_row' AS check_name, coalesce(sum(c - 1), 0) AS failing_rows
FROM (SELECT count(*) AS c FROM geolocation GROUP BY geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city, geolocation_state)
UNION ALL
SELECT 'category_names' AS table_name, 'repeated_row' AS check_name, coalesce(sum(c - 1), 0) AS failing_rows
FROM (SELECT count(*) AS c FROM category_names GROUP BY product_category_name, product_category_name_english)
UNION ALL
SELECT 'shop_orders', 'repeated_key', count(order_id) - count(DISTINCT order_id) FROM shop_orders
UNION ALL
SELECT 'shop_orders', 'null_key', count(*) FILTER (WHERE order_id IS NULL) FROM shop_orders
UNION ALL
SELECT 'order_customers', 'repeated_key', count(customer_id) - count(DISTINCT customer_id) FROM order_customers
UNION ALL
SELECT 'order_customers', 'null_key', count(*) FILTER (WHERE customer_id IS NULL) FROM order_customers
UNION ALL
SELECT 'products', 'repeated_key', count(product_id) - count(DISTINCT product_id) FROM products
UNION ALL
SELECT 'products', 'null_key', count(*) FILTER (WHERE product_id IS NULL) FROM products
UNION ALL
SELECT 'sellers', 'repeated_key', count(seller_id) - count(DISTINCT seller_id) FROM sellers
UNION ALL
SELECT 'sellers', 'null_key', count(*) FILTER (WHERE seller_id IS NULL) FROM sellers
UNION ALL
SELECT 'category_names', 'repeated_key', count(product_category_name) - count(DISTINCT product_category_name) FROM category_names
UNION ALL
SELECT 'category_names', 'null_key', count(*) FILTER (WHERE product_category_name IS NULL) FROM category_names
UNION ALL
SELECT 'order_items', 'unknown_order', count(*) FROM order_items x
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = x.order_id)
UNION ALL
SELECT 'order_payments', 'unknown_order', count(*) FROM order_payments x
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = x.order_id)
UNION ALL
SELECT 'order_reviews', 'unknown_order', count(*) FROM order_reviews x
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = x.order_id)
UNION ALL
SELECT 'order_items', 'unknown_product', count(*) FROM order_items x
WHERE NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = x.product_id)
UNION ALL
SELECT 'order_items', 'unknown_seller', count(*) FROM order_items x
WHERE NOT EXISTS (SELECT 1 FROM sellers s WHERE s.seller_id = x.seller_id)
UNION ALL
SELECT 'shop_orders', 'unknown_customer', count(*) FROM shop_orders x
WHERE NOT EXISTS (SELECT 1 FROM order_customers c WHERE c.customer_id = x.customer_id)
UNION ALL
SELECT 'shop_orders', 'contradictory_delivery', count(*) FILTER (
    WHERE order_delivered_customer_date IS NULL AND (order_status IS NULL OR order_status = 'delivered'))
FROM shop_orders
UNION ALL
SELECT 'shop_orders', 'null_purchase_time', count(*) FILTER (WHERE order_purchase_timestamp IS NULL) FROM shop_orders
)
