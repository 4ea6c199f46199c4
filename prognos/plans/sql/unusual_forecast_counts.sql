-- Versions, unusual versions and versions without a stored change per site and issue day.
SELECT restaurant, CAST(created_at AS DATE) AS issue_day, CAST(COUNT(*) AS BIGINT) AS versions,
       CAST(SUM(CASE WHEN abs(percentage_difference) > 50 THEN 1 ELSE 0 END) AS BIGINT) AS unusual,
       CAST(SUM(CASE WHEN percentage_difference IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS missing_change
FROM predictions
WHERE restaurant IS NOT NULL AND created_at IS NOT NULL
GROUP BY restaurant, CAST(created_at AS DATE)
