-- Mean error of the current forecasts and of last week's sales as a forecast, per site.
WITH daily AS (SELECT restaurant, gastronomic_day AS day, SUM(total_net) AS sales FROM sales_data
               WHERE restaurant IS NOT NULL GROUP BY ALL),
f AS (SELECT DISTINCT ON (restaurant, date) restaurant, date, total_gross AS f FROM predictions
      WHERE created_at IS NOT NULL ORDER BY restaurant, date, created_at DESC, id DESC),
errors AS (SELECT a.restaurant, ABS(a.sales - f.f) AS e, ABS(a.sales - b.sales) AS g
           FROM daily a JOIN daily b ON b.restaurant = a.restaurant AND b.day = a.day - 7
                        JOIN f ON f.restaurant = a.restaurant AND f.date = a.day
           WHERE a.sales IS NOT NULL AND b.sales IS NOT NULL AND f.f <> 0)
SELECT restaurant, COUNT(*) AS days, CAST(SUM(e) AS DOUBLE) / COUNT(*) AS forecast_error,
       CAST(SUM(g) AS DOUBLE) / COUNT(*) AS last_week_error, COUNT(*) FILTER (e < g) AS forecast_better,
       1 - CAST(SUM(e) AS DOUBLE) / NULLIF(CAST(SUM(g) AS DOUBLE), 0) AS skill
FROM errors GROUP BY restaurant
