-- Orders whose payments differ from item value plus freight by more than 0.01.
WITH t AS (
    SELECT order_id, order_status, total_payment_value, total_order_value,
           CAST(total_payment_value AS DECIMAL(38, 2)) AS paid, CAST(total_order_value AS DECIMAL(38, 2)) AS owed
    FROM fact_orders
)
SELECT order_id, order_status, total_payment_value, total_order_value,
       CAST(paid - owed AS DOUBLE) AS difference,
       CASE WHEN paid IS NULL THEN 'no_payment' WHEN owed IS NULL THEN 'no_items'
            WHEN paid - owed > 0 THEN 'overpaid' ELSE 'underpaid' END AS kind
FROM t
WHERE (paid IS NULL) <> (owed IS NULL) OR abs(paid - owed) > 0.01
