-- Current supergroup forecasts against sales by site, by company and for the chain, over site days.
WITH f AS (SELECT DISTINCT ON (restaurant, date, supergroup) restaurant, date, supergroup, total_gross AS f
           FROM supergroup_predictions WHERE created_at IS NOT NULL
           ORDER BY restaurant, date, supergroup, created_at DESC, id DESC),
pairs AS (SELECT f.restaurant, f.supergroup, f.f,
                 (SELECT r.company FROM restaurants r WHERE r.name = f.restaurant ORDER BY r.id LIMIT 1) AS company,
                 (SELECT CASE WHEN COUNT(*) FILTER (s.supergroup = f.supergroup) = 0 AND COUNT(*) > 0 THEN 0
                              ELSE SUM(s.total_net) FILTER (s.supergroup = f.supergroup) END
                  FROM product_sales s WHERE s.restaurant = f.restaurant AND s.gastronomic_day = f.date) AS sold
          FROM f WHERE f.f <> 0 AND f.restaurant IN (SELECT name FROM restaurants)),
levels AS (SELECT 'site' AS level, restaurant AS name, * FROM pairs
           UNION ALL SELECT 'company', company, * FROM pairs
           UNION ALL SELECT 'chain', 'all', * FROM pairs)
SELECT level, name, supergroup, COUNT(*) AS site_days, CAST(SUM(f) AS DECIMAL(28,2)) AS forecast,
       CAST(SUM(sold) AS DECIMAL(28,2)) AS sales,
       AVG(ABS(CAST(sold - f AS DOUBLE) / CAST(f AS DOUBLE)) * 100) AS mean_abs_pct_error
FROM levels WHERE sold IS NOT NULL GROUP BY level, name, supergroup
