-- Live opening-hours tuples of monitored sites with no equal baseline tuple (NULL equals NULL).
WITH sites AS (SELECT DISTINCT restaurant FROM monitored_restaurants),
live AS (SELECT o.start_hour, o.end_hour, o.start_date, o.end_date, r.name AS restaurant, o.day_of_week
         FROM opening_hours o JOIN restaurants r ON r.id = o.restaurant_id
         WHERE r.name IN (SELECT restaurant FROM sites)),
base AS (SELECT o.start_hour, o.end_hour, o.start_date, o.end_date, r.name AS restaurant, o.day_of_week
         FROM opening_hours_baseline o JOIN restaurants r ON r.id = o.restaurant_id
         WHERE r.name IN (SELECT restaurant FROM sites))
SELECT * FROM live l
WHERE NOT EXISTS (
  SELECT 1 FROM base b
  WHERE b.start_hour IS NOT DISTINCT FROM l.start_hour AND b.end_hour IS NOT DISTINCT FROM l.end_hour
    AND b.start_date IS NOT DISTINCT FROM l.start_date AND b.end_date IS NOT DISTINCT FROM l.end_date
    AND b.restaurant IS NOT DISTINCT FROM l.restaurant AND b.day_of_week IS NOT DISTINCT FROM l.day_of_week)
