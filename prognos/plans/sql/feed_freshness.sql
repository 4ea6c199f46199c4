-- The newest issue time of each site in the five forecast feeds, looked up from one list of all issues.
WITH issued AS (
  SELECT 1 AS feed, restaurant, created_at FROM predictions
  UNION ALL SELECT 2, restaurant, created_at FROM predictions_by_hour
  UNION ALL SELECT 3, restaurant, created_at FROM supergroup_predictions
  UNION ALL SELECT 4, restaurant, created_at FROM product_mix_predictions
  UNION ALL SELECT 5, restaurant, created_at FROM type_predictions),
newest AS (
  SELECT restaurant, feed, MAX(created_at) AS newest_at FROM issued
  WHERE restaurant IS NOT NULL AND restaurant NOT IN (${exclude}) GROUP BY restaurant, feed),
site AS (
  SELECT restaurant, MAP_FROM_ENTRIES(LIST((feed, newest_at))) AS by_feed, ARG_MIN(newest_at, feed) FILTER (newest_at IS NOT NULL) AS sort_time
  FROM newest GROUP BY restaurant)
SELECT row_number() OVER (ORDER BY sort_time DESC NULLS FIRST, restaurant) AS sn, restaurant,
       CAST(by_feed[1] AS DATE) AS daily, CAST(by_feed[2] AS DATE) AS hourly, CAST(by_feed[3] AS DATE) AS supergroup,
       CAST(by_feed[4] AS DATE) AS product_mix, CAST(by_feed[5] AS DATE) AS "type"
FROM site
