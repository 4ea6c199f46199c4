-- The tables were taken at 06:00 on the run day; later versions don't exist yet.
WITH versions AS (
  SELECT 'daily' AS feed, restaurant, created_at FROM predictions
  UNION SELECT 'hourly', restaurant, created_at FROM predictions_by_hour
  UNION SELECT 'supergroup', restaurant, created_at FROM supergroup_predictions
  UNION SELECT 'product_mix', restaurant, created_at FROM product_mix_predictions
  UNION SELECT 'type', restaurant, created_at FROM type_predictions
), followed AS (
  SELECT *, created_at + INTERVAL 26 HOUR AS alert_at, lead(created_at) OVER (PARTITION BY feed, restaurant ORDER BY created_at) AS next
  FROM versions WHERE restaurant IS NOT NULL AND created_at <= '${as_of}'::DATE + INTERVAL 6 HOUR
)
SELECT feed, restaurant, created_at AS quiet_since, alert_at, next AS resumed_at FROM followed
WHERE alert_at <= '${as_of}'::DATE + INTERVAL 6 HOUR AND (next IS NULL OR next > alert_at)
