-- Forecast rows carrying their key's greatest issue time (ties all kept).
SELECT p.id, p.date, p.restaurant, p.total_gross, p.created_at
FROM predictions p
WHERE p.created_at = (SELECT MAX(q.created_at) FROM predictions q WHERE q.restaurant = p.restaurant AND q.date = p.date)
