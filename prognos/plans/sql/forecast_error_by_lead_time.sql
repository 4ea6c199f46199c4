-- Error of every usable version by lead time in days, per site.
WITH daily AS (SELECT restaurant, gastronomic_day AS day, SUM(total_net) AS sales
               FROM sales_data WHERE restaurant IS NOT NULL GROUP BY restaurant, gastronomic_day),
e AS (SELECT p.restaurant, CAST(p.date - CAST(p.created_at AS DATE) AS INTEGER) AS lead_days,
             CAST(d.sales - p.total_gross AS DOUBLE) / CAST(p.total_gross AS DOUBLE) * 100 AS bias
      FROM predictions p JOIN daily d ON d.restaurant = p.restaurant AND d.day = p.date
      WHERE p.created_at IS NOT NULL AND p.total_gross IS NOT NULL AND p.total_gross <> 0 AND d.sales IS NOT NULL)
SELECT restaurant, lead_days, CAST(COUNT(*) AS BIGINT) AS versions, AVG(abs(bias)) AS mean_abs_pct_error,
       AVG(bias) AS mean_pct_bias
FROM e GROUP BY restaurant, lead_days
