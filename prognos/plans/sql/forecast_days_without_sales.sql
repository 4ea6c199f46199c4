-- Forecast keys inside their site's sales span with no sales row that day.
WITH span AS (SELECT restaurant, MIN(gastronomic_day) AS lo, MAX(gastronomic_day) AS hi
              FROM sales_data WHERE restaurant IS NOT NULL GROUP BY restaurant)
SELECT p.restaurant, p.date, CAST(COUNT(*) AS BIGINT) AS versions
FROM predictions p JOIN span ON span.restaurant = p.restaurant AND p.date BETWEEN span.lo AND span.hi
WHERE NOT EXISTS (SELECT 1 FROM sales_data s WHERE s.restaurant = p.restaurant AND s.gastronomic_day = p.date)
GROUP BY p.restaurant, p.date
