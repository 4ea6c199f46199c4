-- First and last sales day and the number of distinct sales days per site.
SELECT restaurant, MIN(gastronomic_day) AS first_day, MAX(gastronomic_day) AS last_day,
       CAST(COUNT(DISTINCT gastronomic_day) AS BIGINT) AS days
FROM sales_data WHERE restaurant IS NOT NULL GROUP BY restaurant
