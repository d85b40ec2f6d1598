-- Monthly first-purchase cohorts and the persons of each cohort buying in each later month.
WITH pm AS (
    SELECT DISTINCT c.customer_unique_id, CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS m
    FROM shop_orders o JOIN order_customers c ON o.customer_id = c.customer_id
    WHERE o.order_purchase_timestamp IS NOT NULL
), cohorts AS (
    SELECT customer_unique_id, min(m) AS cohort_month FROM pm GROUP BY 1
), sizes AS (
    SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1
), active AS (
    SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, pm.m) AS INTEGER) AS months_since,
           count(*) AS active_persons
    FROM pm JOIN cohorts c ON pm.customer_unique_id = c.customer_unique_id
    GROUP BY 1, 2
)
SELECT a.cohort_month, a.months_since, a.active_persons, s.cohort_size,
       100.0 * a.active_persons / s.cohort_size AS retention_pct
FROM active a JOIN sizes s ON a.cohort_month = s.cohort_month
