-- Per site and month: absolute error of the latest forecast against net sales, and of the forecast with each
-- day's latest override (when it has an amount) put in its place.
WITH daily AS (SELECT restaurant, gastronomic_day AS day, SUM(total_net) AS sales
               FROM sales_data WHERE restaurant IS NOT NULL GROUP BY restaurant, gastronomic_day),
fm AS (SELECT restaurant, date, MAX(created_at) AS t FROM predictions GROUP BY restaurant, date),
fi AS (SELECT p.restaurant, p.date, MAX(p.id) AS id FROM predictions p
       JOIN fm ON fm.restaurant = p.restaurant AND fm.date = p.date AND fm.t = p.created_at
       GROUP BY p.restaurant, p.date),
fc AS (SELECT p.restaurant, p.date, p.total_gross AS forecast FROM predictions p JOIN fi ON fi.id = p.id
       WHERE p.total_gross IS NOT NULL),
om AS (SELECT restaurant, date, MAX(created_at) AS t FROM user_predictions GROUP BY restaurant, date),
oi AS (SELECT u.restaurant, u.date, MAX(u.id) AS id FROM user_predictions u
       JOIN om ON om.restaurant = u.restaurant AND om.date = u.date AND om.t = u.created_at
       GROUP BY u.restaurant, u.date),
ov AS (SELECT u.restaurant, u.date, u.total_gross AS override FROM user_predictions u JOIN oi ON oi.id = u.id
       WHERE u.total_gross IS NOT NULL),
scored AS (
  SELECT d.restaurant, CAST(date_trunc('month', d.day) AS DATE) AS month_start, ov.override,
         abs(d.sales - fc.forecast) AS fe,
         abs(d.sales - CASE WHEN ov.override IS NULL THEN fc.forecast ELSE ov.override END) AS ee
  FROM daily d
  JOIN fc ON fc.restaurant = d.restaurant AND fc.date = d.day
  LEFT JOIN ov ON ov.restaurant = d.restaurant AND ov.date = d.day
  WHERE d.sales IS NOT NULL),
m AS (SELECT restaurant, month_start, CAST(COUNT(*) AS BIGINT) AS days,
             CAST(COUNT(override) AS BIGINT) AS overridden_days,
             CAST(SUM(fe) AS DECIMAL(28,2)) AS forecast_abs_error,
             CAST(SUM(ee) AS DECIMAL(28,2)) AS effective_abs_error
      FROM scored GROUP BY restaurant, month_start)
SELECT restaurant, month_start, days, overridden_days, forecast_abs_error, effective_abs_error,
       CAST(forecast_abs_error - effective_abs_error AS DECIMAL(28,2)) AS error_reduction,
       CASE WHEN forecast_abs_error <> 0
            THEN CAST(forecast_abs_error - effective_abs_error AS DOUBLE) / CAST(forecast_abs_error AS DOUBLE) * 100
       END AS reduction_pct
FROM m
