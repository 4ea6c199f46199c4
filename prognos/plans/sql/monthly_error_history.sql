-- Mean absolute daily error per site and calendar month, over usable latest-version pairs.
WITH daily AS (SELECT restaurant, gastronomic_day AS day, SUM(total_net) AS sales
               FROM sales_data WHERE restaurant IS NOT NULL GROUP BY restaurant, gastronomic_day),
m AS (SELECT restaurant, date, MAX(created_at) AS t FROM predictions GROUP BY restaurant, date),
pairs AS (
  SELECT d.restaurant, d.day, d.sales, p.total_gross AS forecast,
         abs(CAST(d.sales - p.total_gross AS DOUBLE) / CAST(p.total_gross AS DOUBLE)) * 100 AS err
  FROM daily d
  JOIN predictions p ON p.restaurant = d.restaurant AND p.date = d.day
  JOIN m ON m.restaurant = p.restaurant AND m.date = p.date AND m.t = p.created_at
  WHERE d.sales IS NOT NULL AND p.total_gross IS NOT NULL AND p.total_gross <> 0)
SELECT restaurant, CAST(date_trunc('month', day) AS DATE) AS from_date, last_day(day) AS to_date,
       CAST(SUM(sales) AS DECIMAL(28,2)) AS sales, CAST(SUM(forecast) AS DECIMAL(28,2)) AS forecast,
       CAST(round_even(AVG(err), 2) AS DECIMAL(38,2)) AS avg_abs_pct_diff, CAST(COUNT(*) AS BIGINT) AS days
FROM pairs GROUP BY restaurant, CAST(date_trunc('month', day) AS DATE), last_day(day)
