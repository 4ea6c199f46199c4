-- One alert per forecast version of a monitored site with a stored change beyond ±50 %.
SELECT id, restaurant, date, created_at, total_gross, percentage_difference
FROM predictions
WHERE restaurant IN (SELECT restaurant FROM monitored_restaurants) AND abs(percentage_difference) > 50
