-- Every version whose stored change lies strictly beyond ±50 %.
SELECT id, restaurant, date, created_at, CAST(created_at AS DATE) AS issue_day, total_gross, percentage_difference
FROM predictions
WHERE percentage_difference > 50 OR percentage_difference < -50
