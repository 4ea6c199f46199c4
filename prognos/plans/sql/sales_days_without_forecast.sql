-- Site days with sales and no forecast row for that site and date.
SELECT s.restaurant, s.gastronomic_day, CAST(SUM(s.total_net) AS DECIMAL(28,2)) AS total_net
FROM sales_data s
WHERE s.restaurant IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM predictions p WHERE p.restaurant = s.restaurant AND p.date = s.gastronomic_day)
GROUP BY s.restaurant, s.gastronomic_day
