-- Nightly runs (versions issued before noon) whose first version came after the report time.
WITH night AS (SELECT restaurant, CAST(created_at AS DATE) AS issue_day, created_at FROM predictions
               WHERE restaurant IS NOT NULL AND created_at IS NOT NULL AND CAST(created_at AS TIME) < TIME '12:00:00')
SELECT restaurant, issue_day, MIN(created_at) AS first_at, MAX(created_at) AS last_at, CAST(COUNT(*) AS BIGINT) AS versions
FROM night GROUP BY restaurant, issue_day
HAVING CAST(MIN(created_at) AS TIME) > CAST(TIMESTAMP '${as_of}' AS TIME)
