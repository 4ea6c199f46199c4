-- One row per key: greatest issue time, then greatest id, with the number of rows tied on that time.
WITH m AS (SELECT restaurant, date, MAX(created_at) AS t FROM predictions GROUP BY restaurant, date),
tied AS (SELECT p.* FROM predictions p JOIN m ON m.restaurant = p.restaurant AND m.date = p.date AND m.t = p.created_at)
SELECT restaurant, date, MAX(id) AS id, arg_max_null(total_gross, id) AS total_gross, MAX(created_at) AS created_at,
       CAST(COUNT(*) AS BIGINT) AS tied_versions
FROM tied GROUP BY restaurant, date
