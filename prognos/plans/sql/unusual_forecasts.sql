-- Forecast versions of monitored sites issued on the run day with a stored change beyond ±50 %.
SELECT date, total_gross, created_at, restaurant, percentage_difference
FROM predictions
WHERE restaurant IN (SELECT restaurant FROM monitored_restaurants)
  AND CAST(created_at AS DATE) = CAST(TIMESTAMP '${as_of}' AS DATE)
  AND (percentage_difference > 50 OR percentage_difference < -50)
