-- Current quantity forecasts per site and product group against what was sold.
WITH f AS (SELECT restaurant, date, product_group, MAX((created_at, id)) AS newest
           FROM product_mix_predictions WHERE created_at IS NOT NULL GROUP BY ALL),
current_f AS (SELECT DISTINCT p.restaurant, p.date, p.product_group, p.quantity AS f FROM product_mix_predictions p
              JOIN f ON f.restaurant = p.restaurant AND f.date = p.date AND f.product_group = p.product_group
                    AND f.newest = (p.created_at, p.id)),
pairs AS (SELECT c.restaurant, c.product_group, c.f,
                 (SELECT CASE WHEN COUNT(*) FILTER (s.product_group = c.product_group) = 0 AND COUNT(*) > 0 THEN 0
                              ELSE SUM(s.quantity) FILTER (s.product_group = c.product_group) END
                  FROM product_sales s WHERE s.restaurant = c.restaurant AND s.gastronomic_day = c.date) AS sold
          FROM current_f c)
SELECT restaurant, product_group, COUNT(*) AS days, CAST(SUM(f) AS BIGINT) AS forecast_quantity,
       CAST(SUM(sold) AS BIGINT) AS sold_quantity,
       AVG(ABS(CAST(sold - f AS DOUBLE) / f) * 100) FILTER (f <> 0) AS mean_abs_pct_error,
       CAST(SUM(sold) - SUM(f) AS DOUBLE) / NULLIF(SUM(f), 0) * 100 AS bias_pct
FROM pairs WHERE f IS NOT NULL AND sold IS NOT NULL GROUP BY restaurant, product_group
