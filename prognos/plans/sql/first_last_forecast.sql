-- First and last amount per key and the revision, rounded half away from zero in integer cents.
WITH o AS (
  SELECT restaurant, date, total_gross,
         row_number() OVER (PARTITION BY restaurant, date ORDER BY created_at ASC NULLS LAST, id) AS k,
         COUNT(*) OVER (PARTITION BY restaurant, date) AS n
  FROM predictions),
fl AS (
  SELECT restaurant, date, MAX(n) AS versions,
         MAX(CASE WHEN k = 1 THEN total_gross END) AS first_total_gross,
         MAX(CASE WHEN k = n THEN total_gross END) AS last_total_gross
  FROM o GROUP BY restaurant, date),
c AS (SELECT *, CAST(first_total_gross * 100 AS HUGEINT) AS f, CAST(last_total_gross * 100 AS HUGEINT) AS l FROM fl)
SELECT restaurant, date, CAST(versions AS BIGINT) AS versions, first_total_gross, last_total_gross,
       CASE WHEN f IS NULL OR l IS NULL OR f = 0 THEN NULL
            ELSE CAST(CAST(sign(l - f) * sign(f) * ((20000 * abs(l - f) + abs(f)) // (2 * abs(f))) AS DECIMAL(38,0)) / 100
                      AS DECIMAL(38,2)) END AS revision_pct
FROM c
