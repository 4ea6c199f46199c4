-- Seven-day sales against latest forecasts, ending on each monitored site's last sales day.
WITH sites AS (SELECT restaurant, MIN(site_pos) AS site_pos FROM monitored_restaurants GROUP BY restaurant),
anchor AS (SELECT restaurant, MAX(gastronomic_day) AS to_date, MAX(gastronomic_day) - 6 AS from_date
           FROM sales_data WHERE restaurant IN (SELECT restaurant FROM sites) GROUP BY restaurant),
newest AS (SELECT restaurant, date, MAX(created_at) AS m FROM predictions GROUP BY restaurant, date),
fc AS (SELECT a.restaurant, SUM(p.total_gross) AS forecast
       FROM anchor a
       JOIN predictions p ON p.restaurant = a.restaurant AND p.date BETWEEN a.from_date AND a.to_date
       JOIN newest n ON n.restaurant = p.restaurant AND n.date = p.date AND n.m = p.created_at
       GROUP BY a.restaurant),
sa AS (SELECT a.restaurant, SUM(s.total_net) AS sales
       FROM anchor a JOIN sales_data s ON s.restaurant = a.restaurant
        AND s.gastronomic_day BETWEEN a.from_date AND a.to_date
       GROUP BY a.restaurant)
SELECT CAST(row_number() OVER (ORDER BY st.site_pos) AS BIGINT) AS sn, a.from_date, a.to_date, a.restaurant,
       CAST(sa.sales AS DECIMAL(28,2)) AS sales, CAST(fc.forecast AS DECIMAL(28,2)) AS forecast,
       round_even(CAST((sa.sales - fc.forecast) AS DOUBLE) / CAST(NULLIF(sa.sales, 0) AS DOUBLE) * 100, 2)
         AS percentage_change
FROM anchor a JOIN sa ON sa.restaurant = a.restaurant JOIN fc ON fc.restaurant = a.restaurant
JOIN sites st ON st.restaurant = a.restaurant
