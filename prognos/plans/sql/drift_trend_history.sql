-- Trend label per monitored site for each run day from the first of the run's month to the run day.
WITH sites AS (SELECT DISTINCT restaurant FROM monitored_restaurants),
runs AS (SELECT CAST(d AS DATE) AS run_day
         FROM range(CAST(date_trunc('month', CAST(TIMESTAMP '${as_of}' AS DATE)) AS TIMESTAMP),
                    CAST(CAST(TIMESTAMP '${as_of}' AS DATE) + 1 AS TIMESTAMP), INTERVAL 1 DAY) t(d)),
v AS (
  SELECT DISTINCT restaurant, date,
         FIRST_VALUE(total_gross) OVER w AS fg, LAST_VALUE(total_gross) OVER w AS lg
  FROM predictions
  WHERE restaurant IN (SELECT restaurant FROM sites)
  WINDOW w AS (PARTITION BY restaurant, date ORDER BY created_at ASC NULLS LAST, id
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)),
c AS (SELECT restaurant, date, CAST(fg * 100 AS HUGEINT) AS f, CAST(lg * 100 AS HUGEINT) AS l FROM v),
detail AS (
  SELECT restaurant, date,
         CASE WHEN f IS NULL OR l IS NULL OR f = 0 THEN NULL
              ELSE CAST(sign(l - f) * sign(f) * ((20000 * abs(l - f) + abs(f)) // (2 * abs(f))) AS DECIMAL(38,0)) / 100
         END AS chg
  FROM c)
SELECT r.run_day, s.restaurant, CAST(COUNT(d.date) AS BIGINT) AS days, CAST(SUM(d.chg) AS DOUBLE) / NULLIF(COUNT(d.chg), 0) AS mean_change,
       CASE WHEN COUNT(d.chg) = 0 THEN 'No Data' WHEN SUM(d.chg) > 0 THEN 'Increasing'
            WHEN SUM(d.chg) < 0 THEN 'Decreasing' ELSE 'Stable' END AS trend
FROM runs r CROSS JOIN sites s
LEFT JOIN detail d ON d.restaurant = s.restaurant AND d.date BETWEEN r.run_day + 1 AND r.run_day + 14
GROUP BY r.run_day, s.restaurant
