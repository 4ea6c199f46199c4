-- Rows issued per feed, site and issue day, with the first and last issue time.
WITH u AS (
  SELECT 'daily' AS feed, restaurant, created_at FROM predictions
  UNION ALL SELECT 'hourly', restaurant, created_at FROM predictions_by_hour
  UNION ALL SELECT 'supergroup', restaurant, created_at FROM supergroup_predictions
  UNION ALL SELECT 'product_mix', restaurant, created_at FROM product_mix_predictions
  UNION ALL SELECT 'type', restaurant, created_at FROM type_predictions)
SELECT feed, restaurant, CAST(created_at AS DATE) AS issue_day, CAST(COUNT(*) AS BIGINT) AS rows,
       MIN(created_at) AS first_at, MAX(created_at) AS last_at
FROM u WHERE restaurant IS NOT NULL AND created_at IS NOT NULL
GROUP BY feed, restaurant, CAST(created_at AS DATE)
