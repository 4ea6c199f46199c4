-- Rows and rows with a NULL first column of every source table.
SELECT 'predictions' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT(*) - COUNT(id) AS BIGINT) AS null_keys FROM predictions
UNION ALL SELECT 'predictions_by_hour', COUNT(*), COUNT(*) - COUNT(id) FROM predictions_by_hour
UNION ALL SELECT 'supergroup_predictions', COUNT(*), COUNT(*) - COUNT(id) FROM supergroup_predictions
UNION ALL SELECT 'product_mix_predictions', COUNT(*), COUNT(*) - COUNT(id) FROM product_mix_predictions
UNION ALL SELECT 'type_predictions', COUNT(*), COUNT(*) - COUNT(id) FROM type_predictions
UNION ALL SELECT 'user_predictions', COUNT(*), COUNT(*) - COUNT(id) FROM user_predictions
UNION ALL SELECT 'sales_data', COUNT(*), COUNT(*) - COUNT(gastronomic_day) FROM sales_data
UNION ALL SELECT 'opening_hours', COUNT(*), COUNT(*) - COUNT(id) FROM opening_hours
UNION ALL SELECT 'opening_hours_baseline', COUNT(*), COUNT(*) - COUNT(id) FROM opening_hours_baseline
UNION ALL SELECT 'restaurants', COUNT(*), COUNT(*) - COUNT(id) FROM restaurants
UNION ALL SELECT 'monitored_restaurants', COUNT(*), COUNT(*) - COUNT(site_pos) FROM monitored_restaurants
