-- Current daily forecasts beside the sums of the current hourly, supergroup and sales-type forecasts.
WITH
h AS (SELECT restaurant, date, CASE WHEN COUNT(*) = COUNT(total_gross) THEN SUM(total_gross) END AS total
      FROM (SELECT DISTINCT ON (restaurant, date, hour) * FROM predictions_by_hour
            WHERE created_at IS NOT NULL ORDER BY restaurant, date, hour, created_at DESC, id DESC) GROUP BY ALL),
g AS (SELECT restaurant, date, CASE WHEN COUNT(*) = COUNT(total_gross) THEN SUM(total_gross) END AS total
      FROM (SELECT DISTINCT ON (restaurant, date, supergroup) * FROM supergroup_predictions
            WHERE created_at IS NOT NULL ORDER BY restaurant, date, supergroup, created_at DESC, id DESC) GROUP BY ALL),
y AS (SELECT restaurant, date, CASE WHEN COUNT(*) = COUNT(total_gross) THEN SUM(total_gross) END AS total
      FROM (SELECT DISTINCT ON (restaurant, date, sales_type) * FROM type_predictions
            WHERE created_at IS NOT NULL ORDER BY restaurant, date, sales_type, created_at DESC, id DESC) GROUP BY ALL),
d AS (SELECT DISTINCT ON (restaurant, date) restaurant, date, total_gross AS total FROM predictions
      WHERE created_at IS NOT NULL ORDER BY restaurant, date, created_at DESC, id DESC),
days AS (SELECT restaurant, date FROM h UNION SELECT restaurant, date FROM g UNION SELECT restaurant, date FROM y)
SELECT days.restaurant, days.date, d.total AS daily, h.total AS hourly, g.total AS supergroup, y.total AS type,
       CAST(h.total - d.total AS DOUBLE) / NULLIF(CAST(d.total AS DOUBLE), 0) * 100 AS hourly_gap_pct,
       CAST(g.total - d.total AS DOUBLE) / NULLIF(CAST(d.total AS DOUBLE), 0) * 100 AS supergroup_gap_pct,
       CAST(y.total - d.total AS DOUBLE) / NULLIF(CAST(d.total AS DOUBLE), 0) * 100 AS type_gap_pct
FROM days LEFT JOIN d USING (restaurant, date) LEFT JOIN h USING (restaurant, date)
     LEFT JOIN g USING (restaurant, date) LEFT JOIN y USING (restaurant, date)
WHERE days.restaurant IS NOT NULL
