-- Month-to-date sales, latest forecasts and mean absolute daily error against the forecast.
WITH b AS (SELECT CAST(date_trunc('month', CAST(TIMESTAMP '${as_of}' AS DATE) - 1) AS DATE) AS from_date,
                  CAST(TIMESTAMP '${as_of}' AS DATE) - 1 AS to_date),
daily AS (SELECT s.restaurant, s.gastronomic_day AS day, SUM(s.total_net) AS sales
          FROM sales_data s, b
          WHERE s.gastronomic_day BETWEEN b.from_date AND b.to_date
            AND s.restaurant IN (SELECT restaurant FROM monitored_restaurants)
          GROUP BY s.restaurant, s.gastronomic_day),
newest AS (SELECT restaurant, date, MAX(created_at) AS m FROM predictions GROUP BY restaurant, date),
latest AS (SELECT p.restaurant, p.date, p.total_gross
           FROM predictions p JOIN newest n ON n.restaurant = p.restaurant AND n.date = p.date AND n.m = p.created_at),
pairs AS (SELECT d.restaurant, d.sales, l.total_gross AS forecast,
                 abs(CAST(d.sales - l.total_gross AS DOUBLE) / CAST(l.total_gross AS DOUBLE)) * 100 AS err
          FROM daily d JOIN latest l ON l.restaurant = d.restaurant AND l.date = d.day
          WHERE d.sales IS NOT NULL AND l.total_gross IS NOT NULL AND l.total_gross <> 0)
SELECT b.from_date, b.to_date, CAST(SUM(p.sales) AS DECIMAL(28,2)) AS sales,
       CAST(SUM(p.forecast) AS DECIMAL(28,2)) AS forecast, p.restaurant,
       CAST(round_even(AVG(p.err), 2) AS DECIMAL(38,2)) AS avg_abs_pct_diff
FROM pairs p, b
GROUP BY b.from_date, b.to_date, p.restaurant
