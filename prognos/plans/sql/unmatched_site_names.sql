-- Fact-table site names equal to no account name, and whether a trimmed, lower-cased match exists.
WITH u AS (
  SELECT 'sales_data' AS source_table, restaurant FROM sales_data
  UNION ALL SELECT 'predictions', restaurant FROM predictions
  UNION ALL SELECT 'predictions_by_hour', restaurant FROM predictions_by_hour
  UNION ALL SELECT 'supergroup_predictions', restaurant FROM supergroup_predictions
  UNION ALL SELECT 'product_mix_predictions', restaurant FROM product_mix_predictions
  UNION ALL SELECT 'type_predictions', restaurant FROM type_predictions
  UNION ALL SELECT 'user_predictions', restaurant FROM user_predictions),
c AS (SELECT source_table, restaurant, COUNT(*) AS rows FROM u WHERE restaurant IS NOT NULL
      GROUP BY source_table, restaurant)
SELECT source_table, restaurant, CAST(rows AS BIGINT) AS rows,
       EXISTS (SELECT 1 FROM restaurants r
               WHERE lower(regexp_replace(r.name, '^\s+|\s+$$', '', 'g'))
                   = lower(regexp_replace(c.restaurant, '^\s+|\s+$$', '', 'g'))) AS near_match
FROM c WHERE restaurant NOT IN (SELECT name FROM restaurants)
