-- Newest issue time and number of versions per feed and site.
WITH u AS (
  SELECT 'daily' AS feed, restaurant, created_at FROM predictions
  UNION ALL SELECT 'hourly', restaurant, created_at FROM predictions_by_hour
  UNION ALL SELECT 'supergroup', restaurant, created_at FROM supergroup_predictions
  UNION ALL SELECT 'product_mix', restaurant, created_at FROM product_mix_predictions
  UNION ALL SELECT 'type', restaurant, created_at FROM type_predictions)
SELECT feed, restaurant, MAX(created_at) AS last_created_at, CAST(COUNT(*) AS BIGINT) AS versions
FROM u WHERE restaurant IS NOT NULL GROUP BY feed, restaurant
