-- The new baseline: exactly the live opening-hours rows.
SELECT id, restaurant_id, day_of_week, start_hour, end_hour, start_date, end_date FROM opening_hours
