-- Live rows overlapping an earlier-starting row of the same site and weekday, with the earlier row
-- that reaches furthest (open-ended rows never end).
WITH h AS (SELECT o.*, r.name AS restaurant, COALESCE(o.end_date, DATE '9999-12-31') AS e
           FROM opening_hours o JOIN restaurants r ON r.id = o.restaurant_id),
prior AS (
  SELECT b.id, a.id AS aid, a.e,
         row_number() OVER (PARTITION BY b.id ORDER BY a.e DESC, a.id DESC) AS k
  FROM h a JOIN h b ON a.restaurant_id = b.restaurant_id AND a.day_of_week = b.day_of_week
   AND (a.start_date, a.id) < (b.start_date, b.id))
SELECT b.id, b.restaurant, b.day_of_week, b.start_hour, b.end_hour, b.start_date, b.end_date, p.aid AS overlaps_id
FROM h b JOIN prior p ON p.id = b.id AND p.k = 1
WHERE p.e >= b.start_date
