-- Review ids found on two or more orders, and whether their scores agree.
SELECT review_id, count(DISTINCT order_id) AS orders, count(*) AS rows,
       count(DISTINCT review_score) <= 1 AS same_score
FROM order_reviews GROUP BY 1 HAVING count(DISTINCT order_id) >= 2
