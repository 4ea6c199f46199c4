-- The deduplicated allow-list with positions and whether each name is a known account.
WITH kept AS (SELECT restaurant, MIN(site_pos) AS site_pos FROM monitored_restaurants
              WHERE restaurant IS NOT NULL GROUP BY restaurant)
SELECT restaurant, site_pos, CAST(rank() OVER (ORDER BY site_pos) AS INTEGER) AS position,
       EXISTS (SELECT 1 FROM restaurants r WHERE r.name = kept.restaurant) AS known
FROM kept
