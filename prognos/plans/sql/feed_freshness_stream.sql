-- Newest issue date per site in each feed, every non-excluded site of any feed.
WITH u AS (
  SELECT restaurant, created_at AS d, NULL::TIMESTAMP AS h, NULL::TIMESTAMP AS s, NULL::TIMESTAMP AS m, NULL::TIMESTAMP AS y FROM predictions
  UNION ALL SELECT restaurant, NULL, created_at, NULL, NULL, NULL FROM predictions_by_hour
  UNION ALL SELECT restaurant, NULL, NULL, created_at, NULL, NULL FROM supergroup_predictions
  UNION ALL SELECT restaurant, NULL, NULL, NULL, created_at, NULL FROM product_mix_predictions
  UNION ALL SELECT restaurant, NULL, NULL, NULL, NULL, created_at FROM type_predictions)
SELECT restaurant, CAST(MAX(d) AS DATE) AS daily, CAST(MAX(h) AS DATE) AS hourly, CAST(MAX(s) AS DATE) AS supergroup,
       CAST(MAX(m) AS DATE) AS product_mix, CAST(MAX(y) AS DATE) AS "type"
FROM u WHERE restaurant IS NOT NULL AND restaurant NOT IN (${exclude})
GROUP BY restaurant
