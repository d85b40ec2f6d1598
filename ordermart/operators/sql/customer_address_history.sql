-- Per person: periods of successive orders with the same address.
WITH visits AS (
    SELECT c.customer_unique_id, o.order_purchase_timestamp AS bought,
           c.customer_zip_code_prefix, c.customer_city, c.customer_state,
           concat_ws('|', coalesce(c.customer_zip_code_prefix, '~'), coalesce(lower(trim(c.customer_city)), '~'),
                     coalesce(c.customer_state, '~')) AS address
    FROM shop_orders o
    JOIN order_customers c USING (customer_id)
    WHERE o.order_purchase_timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY c.customer_unique_id, o.order_purchase_timestamp
                               ORDER BY o.order_id) = 1
),
moves AS (
    SELECT * FROM visits
    QUALIFY address IS DISTINCT FROM lag(address) OVER (PARTITION BY customer_unique_id ORDER BY bought)
),
periods AS (
    SELECT *, lead(bought) OVER (PARTITION BY customer_unique_id ORDER BY bought) AS valid_to FROM moves
)
SELECT customer_unique_id, bought AS valid_from, valid_to, valid_to IS NULL AS is_current,
       customer_zip_code_prefix, customer_city, customer_state
FROM periods
