-- Site days whose last batch was loaded after the day following the business day.
SELECT restaurant, gastronomic_day, MIN(loaded_at) AS first_loaded_at, MAX(loaded_at) AS last_loaded_at,
       CAST(CAST(MAX(loaded_at) AS DATE) - gastronomic_day AS INTEGER) AS delay_days, CAST(COUNT(*) AS BIGINT) AS batches
FROM sales_data WHERE restaurant IS NOT NULL
GROUP BY restaurant, gastronomic_day
HAVING CAST(MAX(loaded_at) AS DATE) > gastronomic_day + 1
