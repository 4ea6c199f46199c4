-- Baseline opening-hours rows whose tuple no longer occurs in the live table.
WITH live AS (SELECT r.name AS restaurant, o.day_of_week, o.start_hour, o.end_hour, o.start_date, o.end_date
              FROM opening_hours o JOIN restaurants r ON r.id = o.restaurant_id),
base AS (SELECT o.id, r.name AS restaurant, o.day_of_week, o.start_hour, o.end_hour, o.start_date, o.end_date
         FROM opening_hours_baseline o JOIN restaurants r ON r.id = o.restaurant_id)
SELECT b.* FROM base b
WHERE NOT EXISTS (SELECT 1 FROM live l
                  WHERE (b.start_hour, b.end_hour, b.start_date, b.end_date, b.restaurant, b.day_of_week)
                        IS NOT DISTINCT FROM (l.start_hour, l.end_hour, l.start_date, l.end_date, l.restaurant, l.day_of_week))
