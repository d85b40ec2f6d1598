-- Days whose GMV departs from the trailing 28-day mean by more than 3 standard deviations.
WITH daily AS (
    SELECT purchase_date, sum(CAST(total_order_value AS DECIMAL(38, 2))) AS g
    FROM fact_orders WHERE purchase_date IS NOT NULL GROUP BY 1
), spine AS (
    SELECT CAST(unnest(generate_series(min(purchase_date), max(purchase_date), INTERVAL 1 DAY)) AS DATE) AS purchase_date
    FROM daily
), series AS (
    SELECT s.purchase_date, CAST(coalesce(d.g, 0) AS DOUBLE) AS gmv
    FROM spine s LEFT JOIN daily d ON s.purchase_date = d.purchase_date
), stats AS (
    SELECT purchase_date, gmv,
           row_number() OVER (ORDER BY purchase_date) AS n,
           avg(gmv) OVER w AS window_mean, stddev_pop(gmv) OVER w AS window_sd
    FROM series
    WINDOW w AS (ORDER BY purchase_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT purchase_date, gmv, window_mean, window_sd, (gmv - window_mean) / window_sd AS z
FROM stats
WHERE n > 28 AND window_sd > 0 AND abs(gmv - window_mean) > 3 * window_sd
