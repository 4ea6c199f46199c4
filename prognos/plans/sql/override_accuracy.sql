-- Errors of the latest override and of the latest forecast against sales, per site.
WITH daily AS (SELECT restaurant, gastronomic_day AS day, SUM(total_net) AS sales
               FROM sales_data GROUP BY restaurant, gastronomic_day),
o AS (SELECT restaurant, date, arg_max_null(total_gross, (created_at, id)) AS ov FROM user_predictions GROUP BY restaurant, date),
f AS (SELECT restaurant, date, arg_max_null(total_gross, (created_at, id)) AS fc
      FROM predictions WHERE created_at IS NOT NULL GROUP BY restaurant, date),
k AS (SELECT o.restaurant, abs(CAST(d.sales - o.ov AS DOUBLE) / CAST(o.ov AS DOUBLE)) * 100 AS oe,
             abs(CAST(d.sales - f.fc AS DOUBLE) / CAST(f.fc AS DOUBLE)) * 100 AS fe
      FROM o JOIN f ON f.restaurant = o.restaurant AND f.date = o.date
      JOIN daily d ON d.restaurant = o.restaurant AND d.day = o.date
      WHERE d.sales IS NOT NULL AND o.ov IS NOT NULL AND f.fc IS NOT NULL AND o.ov <> 0 AND f.fc <> 0)
SELECT restaurant, CAST(COUNT(*) AS BIGINT) AS days, AVG(oe) AS override_error, AVG(fe) AS forecast_error,
       CAST(SUM(CASE WHEN oe < fe THEN 1 ELSE 0 END) AS BIGINT) AS override_better
FROM k GROUP BY restaurant
