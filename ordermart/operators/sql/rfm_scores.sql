-- Recency, frequency and monetary values per person with 1-5 quantile scores (as of 2018-10-17).
WITH base AS (
    SELECT customer_unique_id,
           CAST(DATE '2018-10-17' - last_order_date AS INTEGER) AS recency_days,
           total_orders AS frequency, coalesce(lifetime_value, 0.0) AS monetary
    FROM dim_customers_measures
    WHERE total_orders >= 1 AND last_order_date IS NOT NULL
), pos AS (
    SELECT *, count(*) OVER () AS n,
           row_number() OVER (ORDER BY recency_days DESC, customer_unique_id) AS pr,
           row_number() OVER (ORDER BY frequency, customer_unique_id) AS pf,
           row_number() OVER (ORDER BY monetary, customer_unique_id) AS pm
    FROM base
)
SELECT customer_unique_id, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (pr - 1) / n) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (pf - 1) / n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (pm - 1) / n) AS INTEGER) AS m_score
FROM pos
