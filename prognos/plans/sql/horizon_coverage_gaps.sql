-- Days of the coming two weeks without any forecast version, per monitored site.
WITH sites AS (SELECT restaurant, MIN(site_pos) AS site_pos FROM monitored_restaurants GROUP BY restaurant),
days AS (SELECT CAST(CAST(TIMESTAMP '${as_of}' AS DATE) + CAST(i AS INTEGER) AS DATE) AS date FROM range(1, 15) t(i))
SELECT s.restaurant, s.site_pos, d.date
FROM sites s, days d
WHERE NOT EXISTS (SELECT 1 FROM predictions p WHERE p.restaurant = s.restaurant AND p.date = d.date)
