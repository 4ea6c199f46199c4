-- Two-week drift for every site with forecasts: detail rows plus one trend row per site.
WITH v AS (
  SELECT DISTINCT restaurant, date,
         FIRST_VALUE(total_gross) OVER w AS first_total_gross,
         LAST_VALUE(total_gross) OVER w AS last_total_gross
  FROM predictions
  WHERE restaurant IS NOT NULL
    AND date BETWEEN CAST(TIMESTAMP '${as_of}' AS DATE) + 1 AND CAST(TIMESTAMP '${as_of}' AS DATE) + 14
  WINDOW w AS (PARTITION BY restaurant, date ORDER BY created_at ASC NULLS LAST, id
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)),
c AS (SELECT *, CAST(first_total_gross * 100 AS HUGEINT) AS f, CAST(last_total_gross * 100 AS HUGEINT) AS l FROM v),
detail AS (
  SELECT restaurant, date, first_total_gross, last_total_gross,
         CASE WHEN f IS NULL OR l IS NULL OR f = 0 THEN NULL
              ELSE CAST(sign(l - f) * sign(f) * ((20000 * abs(l - f) + abs(f)) // (2 * abs(f))) AS DECIMAL(38,0)) / 100
         END AS chg
  FROM c),
sites AS (SELECT DISTINCT restaurant FROM predictions WHERE restaurant IS NOT NULL),
summary AS (
  SELECT s.restaurant,
         CASE WHEN COUNT(d.chg) = 0 THEN 'No Data' WHEN SUM(d.chg) > 0 THEN 'Increasing'
              WHEN SUM(d.chg) < 0 THEN 'Decreasing' ELSE 'Stable' END AS label
  FROM sites s LEFT JOIN detail d ON d.restaurant = s.restaurant GROUP BY s.restaurant)
SELECT date, restaurant, CAST(first_total_gross AS DECIMAL(18,2)) AS first_total_gross,
       CAST(last_total_gross AS DECIMAL(18,2)) AS last_total_gross, CAST(CAST(chg AS DECIMAL(38,2)) AS VARCHAR) AS change
FROM detail
UNION ALL
SELECT NULL, restaurant, NULL, NULL, label FROM summary
