-- First versus last forecast for the next 14 days per monitored site, plus a trend row per site.
-- The revision is computed in integer cents so that rounding half away from zero is exact.
WITH sites AS (SELECT restaurant, MIN(site_pos) AS site_pos FROM monitored_restaurants GROUP BY restaurant),
v AS (
  SELECT DISTINCT restaurant, date,
         FIRST_VALUE(total_gross) OVER w AS first_total_gross,
         LAST_VALUE(total_gross) OVER w AS last_total_gross
  FROM predictions
  WHERE restaurant IN (SELECT restaurant FROM sites)
    AND date > CAST(TIMESTAMP '${as_of}' AS DATE) AND date < CAST(TIMESTAMP '${as_of}' AS DATE) + 15
  WINDOW w AS (PARTITION BY restaurant, date ORDER BY created_at ASC NULLS LAST, id
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)),
c AS (
  SELECT *, CAST(first_total_gross * 100 AS HUGEINT) AS f, CAST(last_total_gross * 100 AS HUGEINT) AS l FROM v),
detail AS (
  SELECT restaurant, date, first_total_gross, last_total_gross,
         CASE WHEN f IS NULL OR l IS NULL OR f = 0 THEN NULL
              ELSE CAST(sign(l - f) * sign(f) * ((20000 * abs(l - f) + abs(f)) // (2 * abs(f))) AS DECIMAL(38,0)) / 100
         END AS chg
  FROM c),
summary AS (
  SELECT s.restaurant, s.site_pos,
         CASE WHEN AVG(d.chg) IS NULL THEN 'No Data' WHEN SUM(d.chg) > 0 THEN 'Increasing'
              WHEN SUM(d.chg) < 0 THEN 'Decreasing' ELSE 'Stable' END AS label
  FROM sites s LEFT JOIN detail d ON d.restaurant = s.restaurant
  GROUP BY s.restaurant, s.site_pos),
u AS (
  SELECT s.site_pos, d.date, d.restaurant, d.first_total_gross, d.last_total_gross,
         CAST(CAST(d.chg AS DECIMAL(38,2)) AS VARCHAR) AS overall_percentage_change
  FROM detail d JOIN sites s ON s.restaurant = d.restaurant
  UNION ALL
  SELECT site_pos, NULL, restaurant, NULL, NULL, label FROM summary)
SELECT CAST(row_number() OVER (ORDER BY site_pos, date DESC NULLS LAST) AS BIGINT) AS sn,
       date, restaurant, CAST(first_total_gross AS DECIMAL(18,2)) AS first_total_gross,
       CAST(last_total_gross AS DECIMAL(18,2)) AS last_total_gross, overall_percentage_change
FROM u
