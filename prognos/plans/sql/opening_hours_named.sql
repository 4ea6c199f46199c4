-- Live opening hours with the account name of their site.
SELECT o.id, o.restaurant_id, r.name AS restaurant, o.day_of_week, o.start_hour, o.end_hour, o.start_date, o.end_date
FROM opening_hours o JOIN restaurants r ON r.id = o.restaurant_id
