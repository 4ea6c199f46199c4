-- Latest versions beside daily net sales and the absolute error against the forecast.
WITH daily AS (SELECT restaurant, gastronomic_day, SUM(total_net) AS sales
               FROM sales_data WHERE restaurant IS NOT NULL GROUP BY restaurant, gastronomic_day),
m AS (SELECT restaurant, date, MAX(created_at) AS t FROM predictions GROUP BY restaurant, date)
SELECT d.restaurant, d.gastronomic_day AS day, p.id AS forecast_id, CAST(d.sales AS DECIMAL(28,2)) AS sales,
       p.total_gross AS forecast,
       abs(CAST(d.sales - p.total_gross AS DOUBLE) / CAST(NULLIF(p.total_gross, 0) AS DOUBLE)) * 100 AS abs_pct_error
FROM daily d
JOIN predictions p ON p.restaurant = d.restaurant AND p.date = d.gastronomic_day
JOIN m ON m.restaurant = p.restaurant AND m.date = p.date AND m.t = p.created_at
