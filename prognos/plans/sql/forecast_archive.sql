-- Forecast versions that reports of the run day and later still need.
SELECT * FROM predictions p
WHERE NOT COALESCE(p.date < CAST(TIMESTAMP '${as_of}' AS DATE) AND p.created_at < CAST(TIMESTAMP '${as_of}' AS DATE)
                   AND EXISTS (SELECT 1 FROM predictions q WHERE q.restaurant = p.restaurant AND q.date = p.date
                                                             AND q.created_at > p.created_at), FALSE)
