-- Manual overrides of monitored sites entered after 01:01 (with the run's seconds) on the day before the run.
WITH sites AS (SELECT restaurant, MIN(site_pos) AS site_pos FROM monitored_restaurants GROUP BY restaurant),
cut AS (SELECT CAST(CAST(TIMESTAMP '${as_of}' AS DATE) - 1 AS TIMESTAMP) + INTERVAL 61 MINUTE
               + (TIMESTAMP '${as_of}' - date_trunc('minute', TIMESTAMP '${as_of}')) AS cutoff)
SELECT CAST(row_number() OVER (ORDER BY u.date ASC NULLS LAST, s.site_pos, u.created_at, u.id) AS BIGINT) AS sn,
       u.date, u.restaurant, u.total_gross AS user_prediction, u.comment, u.created_at
FROM user_predictions u JOIN sites s ON s.restaurant = u.restaurant, cut
WHERE u.created_at > cut.cutoff
