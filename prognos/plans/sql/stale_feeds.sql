-- Feed and site pairs whose newest version is older than the run day.
WITH u AS (
  SELECT 'daily' AS feed, restaurant, created_at FROM predictions
  UNION ALL SELECT 'hourly', restaurant, created_at FROM predictions_by_hour
  UNION ALL SELECT 'supergroup', restaurant, created_at FROM supergroup_predictions
  UNION ALL SELECT 'product_mix', restaurant, created_at FROM product_mix_predictions
  UNION ALL SELECT 'type', restaurant, created_at FROM type_predictions),
l AS (SELECT feed, restaurant, CAST(MAX(created_at) AS DATE) AS last_day
      FROM u WHERE restaurant IS NOT NULL AND restaurant NOT IN (${exclude}) GROUP BY feed, restaurant)
SELECT feed, restaurant, last_day, CAST(CAST(TIMESTAMP '${as_of}' AS DATE) - last_day AS INTEGER) AS days_behind
FROM l WHERE last_day IS NULL OR last_day < CAST(TIMESTAMP '${as_of}' AS DATE)
