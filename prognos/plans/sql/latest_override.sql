-- The override in force per site and target day: latest entry, ties by highest id.
WITH r AS (SELECT *, row_number() OVER (PARTITION BY restaurant, date ORDER BY created_at DESC NULLS LAST, id DESC) AS k,
                  COUNT(*) OVER (PARTITION BY restaurant, date) AS n
           FROM user_predictions)
SELECT restaurant, date, id, total_gross, comment, created_at, CAST(n AS BIGINT) AS entries FROM r WHERE k = 1
