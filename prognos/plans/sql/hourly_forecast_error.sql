-- Per site and hour of day: net sales of the hour against the latest hourly forecast version, with the summed
-- absolute error, the error relative to sales and the bias (forecast minus sales).
WITH actual AS (SELECT restaurant, gastronomic_day AS date, hour, SUM(total_net) AS sales
                FROM sales_data WHERE restaurant IS NOT NULL AND hour IS NOT NULL
                GROUP BY restaurant, gastronomic_day, hour),
m AS (SELECT restaurant, date, hour, MAX(created_at) AS t FROM predictions_by_hour GROUP BY restaurant, date, hour),
pick AS (SELECT p.restaurant, p.date, p.hour, MAX(p.id) AS id FROM predictions_by_hour p
         JOIN m ON m.restaurant = p.restaurant AND m.date = p.date AND m.hour = p.hour AND m.t = p.created_at
         GROUP BY p.restaurant, p.date, p.hour),
fc AS (SELECT p.restaurant, p.date, p.hour, p.total_gross AS forecast
       FROM predictions_by_hour p JOIN pick ON pick.id = p.id WHERE p.total_gross IS NOT NULL),
g AS (SELECT a.restaurant, a.hour, CAST(COUNT(*) AS BIGINT) AS days, SUM(a.sales) AS s, SUM(fc.forecast) AS f,
             SUM(abs(a.sales - fc.forecast)) AS e
      FROM actual a JOIN fc ON fc.restaurant = a.restaurant AND fc.date = a.date AND fc.hour = a.hour
      WHERE a.sales IS NOT NULL
      GROUP BY a.restaurant, a.hour)
SELECT restaurant, hour, days, CAST(s AS DECIMAL(28,2)) AS sales, CAST(f AS DECIMAL(28,2)) AS forecast,
       CAST(e AS DECIMAL(28,2)) AS abs_error,
       CASE WHEN s <> 0 THEN CAST(e AS DOUBLE) / CAST(s AS DOUBLE) * 100 END AS wape_pct,
       CAST(f - s AS DECIMAL(28,2)) AS bias
FROM g
