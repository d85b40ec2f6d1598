-- Monthly aggregate with calendar attributes of its first day (calendar 2016-01-01..2018-12-31).
SELECT m.*,
       CASE WHEN m.month_start BETWEEN DATE '2016-01-01' AND DATE '2018-12-31'
            THEN CAST(year(m.month_start) AS BIGINT) END AS year,
       CASE WHEN m.month_start BETWEEN DATE '2016-01-01' AND DATE '2018-12-31'
            THEN CAST(quarter(m.month_start) AS BIGINT) END AS quarter,
       CASE WHEN m.month_start BETWEEN DATE '2016-01-01' AND DATE '2018-12-31'
            THEN strftime(m.month_start, '%B') END AS month_name
FROM agg_order_monthly m
ORDER BY month_start
