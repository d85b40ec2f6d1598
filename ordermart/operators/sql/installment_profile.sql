-- Credit card payments by number of installments with value share.
SELECT payment_installments, count(*) AS payments, CAST(sum(payment_value) AS DOUBLE) AS value,
       avg(CAST(payment_value AS DOUBLE)) AS avg_value,
       100.0 * CAST(sum(payment_value) AS DOUBLE) / CAST(sum(sum(payment_value)) OVER () AS DOUBLE) AS value_share_pct
FROM order_payments WHERE payment_type = 'credit_card'
GROUP BY 1
