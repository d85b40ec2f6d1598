-- Per month of review creation: reviews, answered, mean and lower-median hours to answer.
SELECT CAST(date_trunc('month', review_creation_date) AS DATE) AS month_start, count(*) AS reviews,
       count(review_answer_timestamp) AS answered,
       avg(date_sub('second', review_creation_date, review_answer_timestamp) / 3600.0) AS avg_hours,
       quantile_disc(date_sub('second', review_creation_date, review_answer_timestamp), 0.5) / 3600.0 AS median_hours
FROM order_reviews WHERE review_creation_date IS NOT NULL
GROUP BY 1
