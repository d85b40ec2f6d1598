-- Persons in ten equal-size groups by lifetime value (1 = highest) with value share.
WITH pos AS (
    SELECT CAST(lifetime_value AS DECIMAL(38, 2)) AS v, count(*) OVER () AS n,
           row_number() OVER (ORDER BY lifetime_value DESC, customer_unique_id) AS p
    FROM dim_customers_measures WHERE lifetime_value IS NOT NULL
), g AS (
    SELECT CAST(1 + floor(10 * (p - 1) / n) AS INTEGER) AS decile, count(*) AS persons,
           min(v) AS min_value, max(v) AS max_value, sum(v) AS total_value
    FROM pos GROUP BY 1
)
SELECT decile, persons, CAST(min_value AS DOUBLE) AS min_value, CAST(max_value AS DOUBLE) AS max_value,
       CAST(total_value AS DOUBLE) AS total_value,
       100.0 * CAST(total_value AS DOUBLE) / CAST(sum(total_value) OVER () AS DOUBLE) AS value_share_pct
FROM g
