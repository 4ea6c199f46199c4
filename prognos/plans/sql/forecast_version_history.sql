-- Versions numbered per key by issue time (NULL last) then id, with the previous amount.
SELECT id, restaurant, date, created_at, total_gross,
       CAST(row_number() OVER w AS BIGINT) AS version_no,
       lag(total_gross) OVER w AS previous_total_gross,
       CAST(COUNT(*) OVER (PARTITION BY restaurant, date) AS BIGINT) AS versions
FROM predictions
WINDOW w AS (PARTITION BY restaurant, date ORDER BY created_at ASC NULLS LAST, id)
