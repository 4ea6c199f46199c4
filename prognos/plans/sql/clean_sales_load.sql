-- Daily sales per site account, with repeated loads of a batch counted once.
WITH names AS (SELECT name, ANY_VALUE(id) AS id, COUNT(*) AS n FROM restaurants GROUP BY name),
plain AS (SELECT lower(trim(name, E' \t\n\x0b\x0c\r')) AS p, ANY_VALUE(id) AS id, ANY_VALUE(name) AS name, COUNT(*) AS n
          FROM restaurants GROUP BY 1),
placed AS (SELECT CASE WHEN e.name IS NULL THEN p.id ELSE e.id END AS site_id,
                  CASE WHEN e.name IS NULL THEN p.name ELSE e.name END AS site, s.*
           FROM sales_data s LEFT JOIN names e ON e.name = s.restaurant
                LEFT JOIN plain p ON p.p = lower(trim(s.restaurant, E' \t\n\x0b\x0c\r'))
           WHERE CASE WHEN e.name IS NULL THEN p.n ELSE e.n END = 1),
batches AS (SELECT DISTINCT * EXCLUDE (restaurant) FROM placed),
loads AS (SELECT site_id, gastronomic_day, COUNT(*) AS n FROM placed GROUP BY ALL)
SELECT b.site_id, b.site AS restaurant, b.gastronomic_day AS day, CAST(SUM(b.total_net) AS DECIMAL(28,2)) AS net,
       CAST(SUM(b.total_gross) AS DECIMAL(28,2)) AS gross, COUNT(*) AS batches, ANY_VALUE(l.n) - COUNT(*) AS repeats
FROM batches b JOIN loads l ON l.site_id = b.site_id AND l.gastronomic_day = b.gastronomic_day
GROUP BY b.site_id, b.site, b.gastronomic_day
