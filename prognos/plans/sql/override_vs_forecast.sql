-- Each override beside the forecast version current when it was entered (an as-of match).
WITH cand AS (
  SELECT u.id AS override_id, p.id AS pid,
         row_number() OVER (PARTITION BY u.id ORDER BY p.created_at DESC, p.id DESC) AS k
  FROM user_predictions u
  JOIN predictions p ON p.restaurant = u.restaurant AND p.date = u.date AND p.created_at <= u.created_at),
best AS (SELECT override_id, pid FROM cand WHERE k = 1)
SELECT u.id AS override_id, u.restaurant, u.date, u.total_gross AS override, u.created_at AS override_created_at,
       p.id AS forecast_id, p.total_gross AS forecast, p.created_at AS forecast_created_at,
       CASE WHEN p.total_gross IS NULL OR u.total_gross IS NULL OR p.total_gross = 0 THEN NULL
            ELSE CAST(CAST(sign(CAST(u.total_gross * 100 AS HUGEINT) - CAST(p.total_gross * 100 AS HUGEINT))
                      * sign(CAST(p.total_gross * 100 AS HUGEINT))
                      * ((20000 * abs(CAST(u.total_gross * 100 AS HUGEINT) - CAST(p.total_gross * 100 AS HUGEINT))
                          + abs(CAST(p.total_gross * 100 AS HUGEINT)))
                         // (2 * abs(CAST(p.total_gross * 100 AS HUGEINT)))) AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2))
       END AS gap_pct
FROM user_predictions u LEFT JOIN best b ON b.override_id = u.id LEFT JOIN predictions p ON p.id = b.pid
