-- Every manual override of a monitored site.
SELECT id, date, restaurant, total_gross AS user_prediction, comment, created_at
FROM user_predictions
WHERE restaurant IN (SELECT restaurant FROM monitored_restaurants)
