-- Persons whose rows carry two or more distinct addresses (city trimmed and lower-cased).
SELECT customer_unique_id, count(*) AS customer_rows,
       count(DISTINCT (customer_zip_code_prefix, lower(trim(customer_city)), customer_state)) AS addresses,
       count(DISTINCT customer_zip_code_prefix) AS zips, count(DISTINCT customer_state) AS states
FROM order_customers GROUP BY 1
HAVING count(DISTINCT (customer_zip_code_prefix, lower(trim(customer_city)), customer_state)) >= 2
