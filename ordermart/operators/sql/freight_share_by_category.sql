-- Per category: freight as a share of price, and mean freight per kilogram.
SELECT l.product_category, count(*) AS lines,
       CASE WHEN sum(l.price) FILTER (WHERE l.price IS NOT NULL AND l.freight_value IS NOT NULL) <> 0
            THEN 100.0 * CAST(sum(l.freight_value) FILTER (WHERE l.price IS NOT NULL AND l.freight_value IS NOT NULL) AS DOUBLE)
                 / CAST(sum(l.price) FILTER (WHERE l.price IS NOT NULL AND l.freight_value IS NOT NULL) AS DOUBLE)
       END AS freight_share_pct,
       avg(CAST(l.freight_value AS DOUBLE) / (p.product_weight_g / 1000.0))
           FILTER (WHERE l.freight_value IS NOT NULL AND p.product_weight_g > 0) AS freight_per_kg
FROM fact_order_items l LEFT JOIN products p ON l.product_id = p.product_id
GROUP BY 1
