-- The current forecast per key: greatest issue time, ties by greatest id; no issue time never enters.
SELECT restaurant, date, id, total_gross, created_at
FROM (SELECT *, row_number() OVER (PARTITION BY restaurant, date ORDER BY created_at DESC, id DESC) AS k
      FROM predictions WHERE created_at IS NOT NULL)
WHERE k = 1
