-- Keys whose greatest issue time carries more than one version.
SELECT p.restaurant, p.date, p.created_at, CAST(COUNT(*) AS BIGINT) AS versions,
       CAST(COUNT(DISTINCT p.total_gross) AS BIGINT) AS distinct_amounts, MIN(p.total_gross) AS min_total_gross,
       MAX(p.total_gross) AS max_total_gross, CAST(SUM(p.total_gross) AS DECIMAL(28,2)) AS counted_total_gross
FROM predictions p
WHERE p.created_at = (SELECT MAX(q.created_at) FROM predictions q WHERE q.restaurant = p.restaurant AND q.date = p.date)
GROUP BY p.restaurant, p.date, p.created_at
HAVING COUNT(*) > 1
