-- Calendar days between each feed and site's first and last issue day on which it issued nothing,
-- with the run days around the gap.
WITH u AS (
  SELECT 'daily' AS feed, restaurant, created_at FROM predictions
  UNION ALL SELECT 'hourly', restaurant, created_at FROM predictions_by_hour
  UNION ALL SELECT 'supergroup', restaurant, created_at FROM supergroup_predictions
  UNION ALL SELECT 'product_mix', restaurant, created_at FROM product_mix_predictions
  UNION ALL SELECT 'type', restaurant, created_at FROM type_predictions),
d AS (SELECT DISTINCT feed, restaurant, CAST(created_at AS DATE) AS day
      FROM u WHERE restaurant IS NOT NULL AND created_at IS NOT NULL),
span AS (SELECT feed, restaurant, MIN(day) AS lo, MAX(day) AS hi FROM d GROUP BY feed, restaurant),
cal AS (SELECT s.feed, s.restaurant, CAST(g.ts AS DATE) AS day
        FROM span s, LATERAL generate_series(CAST(s.lo AS TIMESTAMP), CAST(s.hi AS TIMESTAMP), INTERVAL 1 DAY) AS g(ts))
SELECT c.feed, c.restaurant, c.day AS missing_day,
       (SELECT MAX(x.day) FROM d x WHERE x.feed = c.feed AND x.restaurant = c.restaurant AND x.day < c.day)
         AS previous_run_day,
       (SELECT MIN(x.day) FROM d x WHERE x.feed = c.feed AND x.restaurant = c.restaurant AND x.day > c.day)
         AS next_run_day
FROM cal c
WHERE NOT EXISTS (SELECT 1 FROM d x WHERE x.feed = c.feed AND x.restaurant = c.restaurant AND x.day = c.day)
