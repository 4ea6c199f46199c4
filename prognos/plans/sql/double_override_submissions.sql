-- Overrides repeating the immediately preceding entry with the same content within 60 seconds.
SELECT b.id, a.id AS previous_id, b.restaurant, b.date, b.total_gross, b.comment, b.created_at,
       CAST(date_diff('second', a.created_at, b.created_at) AS BIGINT) AS seconds_after
FROM user_predictions a JOIN user_predictions b
  ON a.restaurant IS NOT DISTINCT FROM b.restaurant AND a.date IS NOT DISTINCT FROM b.date
 AND a.total_gross IS NOT DISTINCT FROM b.total_gross AND a.comment IS NOT DISTINCT FROM b.comment
 AND (a.created_at, a.id) < (b.created_at, b.id)
WHERE date_diff('second', a.created_at, b.created_at) <= 60
  AND NOT EXISTS (
    SELECT 1 FROM user_predictions c
    WHERE c.restaurant IS NOT DISTINCT FROM b.restaurant AND c.date IS NOT DISTINCT FROM b.date
      AND c.total_gross IS NOT DISTINCT FROM b.total_gross AND c.comment IS NOT DISTINCT FROM b.comment
      AND (c.created_at, c.id) > (a.created_at, a.id) AND (c.created_at, c.id) < (b.created_at, b.id))
