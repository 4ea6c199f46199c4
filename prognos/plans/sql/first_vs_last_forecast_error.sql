-- Mean error of the first and of the last version of each sales day, per site.
WITH daily AS (SELECT restaurant, gastronomic_day AS day, SUM(total_net) AS sales
               FROM sales_data WHERE restaurant IS NOT NULL GROUP BY restaurant, gastronomic_day),
v AS (SELECT DISTINCT restaurant, date, FIRST_VALUE(total_gross) OVER w AS fg, LAST_VALUE(total_gross) OVER w AS lg
      FROM predictions
      WINDOW w AS (PARTITION BY restaurant, date ORDER BY created_at ASC NULLS LAST, id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)),
s AS (SELECT v.restaurant,
             abs(CAST(d.sales - v.fg AS DOUBLE) / CAST(v.fg AS DOUBLE)) * 100 AS fe,
             abs(CAST(d.sales - v.lg AS DOUBLE) / CAST(v.lg AS DOUBLE)) * 100 AS le
      FROM v JOIN daily d ON d.restaurant = v.restaurant AND d.day = v.date
      WHERE d.sales IS NOT NULL AND v.fg IS NOT NULL AND v.lg IS NOT NULL AND v.fg <> 0 AND v.lg <> 0)
SELECT restaurant, CAST(COUNT(*) AS BIGINT) AS days, AVG(fe) AS first_error, AVG(le) AS last_error,
       CAST(SUM(CASE WHEN le < fe THEN 1 ELSE 0 END) AS BIGINT) AS improved_days
FROM s GROUP BY restaurant
