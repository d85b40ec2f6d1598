-- Running GMV overall and within each year, and running orders, by month.
SELECT month_start, gmv, total_orders,
       sum(coalesce(gmv, 0)) OVER (ORDER BY month_start ROWS UNBOUNDED PRECEDING) AS cum_gmv,
       sum(coalesce(gmv, 0)) OVER (PARTITION BY year(month_start) ORDER BY month_start
                                   ROWS UNBOUNDED PRECEDING) AS ytd_gmv,
       CAST(sum(total_orders) OVER (ORDER BY month_start ROWS UNBOUNDED PRECEDING) AS BIGINT) AS cum_orders
FROM agg_order_monthly
ORDER BY month_start
