WITH versions AS (
  SELECT 'daily' AS feed, restaurant, date, 'all' AS category, id, created_at, total_gross FROM predictions
  UNION ALL SELECT 'hourly', restaurant, date, hour::VARCHAR, id, created_at, total_gross FROM predictions_by_hour
  UNION ALL SELECT 'supergroup', restaurant, date, supergroup, id, created_at, total_gross FROM supergroup_predictions
  UNION ALL SELECT 'type', restaurant, date, sales_type, id, created_at, total_gross FROM type_predictions
), latest AS (
  SELECT * FROM versions WHERE restaurant IS NOT NULL AND created_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY feed, restaurant, date, category ORDER BY created_at DESC, id DESC) = 1
), usable AS (
  SELECT *, sum(total_gross) OVER feeds AS total FROM latest
  WINDOW feeds AS (PARTITION BY feed, restaurant, date)
  QUALIFY count(*) FILTER (total_gross IS NULL OR total_gross < 0) OVER feeds = 0 AND total > 0
), common AS (
  SELECT restaurant, date, 1 / avg(1 / total::DOUBLE) AS total
  FROM (SELECT DISTINCT feed, restaurant, date, total FROM usable) GROUP BY ALL HAVING count(*) > 1
)
SELECT restaurant, date, feed, category, total_gross AS forecast,
       total_gross::DOUBLE / usable.total::DOUBLE * common.total AS reconciled
FROM usable JOIN common USING (restaurant, date)
