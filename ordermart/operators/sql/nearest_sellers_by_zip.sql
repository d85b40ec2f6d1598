-- The five sellers nearest to each customer zip prefix, by comparing all pairs.
WITH points AS (
    SELECT geolocation_zip_code_prefix AS zip, radians(avg(geolocation_lat)) AS lat, radians(avg(geolocation_lng)) AS lng
    FROM geolocation
    GROUP BY geolocation_zip_code_prefix
    HAVING isfinite(avg(geolocation_lat)) AND isfinite(avg(geolocation_lng))
),
pairs AS (
    SELECT c.zip, s.seller_id,
           round(2 * 6371 * asin(sqrt(least(1, sin((q.lat - p.lat) / 2) ** 2
                                          + cos(p.lat) * cos(q.lat) * sin((q.lng - p.lng) / 2) ** 2))), 3) AS km
    FROM (SELECT DISTINCT customer_zip_code_prefix AS zip FROM order_customers) c
    JOIN points p ON p.zip = c.zip
    CROSS JOIN sellers s
    JOIN points q ON q.zip = s.seller_zip_code_prefix
)
SELECT zip AS customer_zip_code_prefix,
       row_number() OVER (PARTITION BY zip ORDER BY km, seller_id)::INT AS rank, seller_id, km AS distance_km
FROM pairs
QUALIFY rank <= 5
