-- The seven reports of the run as digest rows, each row's columns other than sn as a JSON payload,
-- with a message row for an empty override, opening-hours or unusual-forecast section.
WITH sites AS (SELECT restaurant, MIN(site_pos) AS site_pos FROM monitored_restaurants GROUP BY restaurant),
s1 AS (SELECT * FROM (${report_recent_overrides})),
s2 AS (SELECT * FROM (${report_opening_hours_changes})),
s3 AS (SELECT * FROM (${report_feed_freshness})),
s4 AS (SELECT * FROM (${report_month_to_date_error})),
s5 AS (SELECT * FROM (${report_unusual_forecasts})),
s6 AS (SELECT * FROM (${report_trailing_sales_vs_forecast})),
s7 AS (SELECT * FROM (${report_forecast_drift})),
rows AS (
  SELECT 1 AS section_no, 'recent_overrides' AS section, sn AS row_no, restaurant,
         to_json(struct_pack(date := date, restaurant := restaurant, user_prediction := user_prediction,
                             comment := comment, created_at := created_at)) AS payload FROM s1
  UNION ALL
  SELECT 2, 'opening_hours_changes',
         row_number() OVER (ORDER BY st.site_pos, start_hour, end_hour, start_date, end_date, s2.restaurant, day_of_week),
         s2.restaurant,
         to_json(struct_pack(start_hour := start_hour, end_hour := end_hour, start_date := start_date,
                             end_date := end_date, restaurant := s2.restaurant, day_of_week := day_of_week))
  FROM s2 JOIN sites st ON st.restaurant = s2.restaurant
  UNION ALL
  SELECT 3, 'feed_freshness', sn, restaurant,
         to_json(struct_pack(restaurant := restaurant, daily := daily, hourly := hourly, supergroup := supergroup,
                             product_mix := product_mix, "type" := "type")) FROM s3
  UNION ALL
  SELECT 4, 'month_to_date_error', row_number() OVER (ORDER BY st.site_pos), s4.restaurant,
         to_json(struct_pack(from_date := from_date, to_date := to_date, sales := sales, forecast := forecast,
                             restaurant := s4.restaurant, avg_abs_pct_diff := avg_abs_pct_diff))
  FROM s4 JOIN sites st ON st.restaurant = s4.restaurant
  UNION ALL
  SELECT 5, 'unusual_forecasts',
         row_number() OVER (ORDER BY st.site_pos, date, total_gross, created_at, s5.restaurant, percentage_difference),
         s5.restaurant,
         to_json(struct_pack(date := date, total_gross := total_gross, created_at := created_at,
                             restaurant := s5.restaurant, percentage_difference := percentage_difference))
  FROM s5 JOIN sites st ON st.restaurant = s5.restaurant
  UNION ALL
  SELECT 6, 'trailing_sales_vs_forecast', sn, restaurant,
         to_json(struct_pack(from_date := from_date, to_date := to_date, restaurant := restaurant, sales := sales,
                             forecast := forecast, percentage_change := percentage_change)) FROM s6
  UNION ALL
  SELECT 7, 'forecast_drift', sn, restaurant,
         to_json(struct_pack(date := date, restaurant := restaurant, first_total_gross := first_total_gross,
                             last_total_gross := last_total_gross,
                             overall_percentage_change := overall_percentage_change)) FROM s7),
messages AS (
  SELECT * FROM (VALUES (1, 'recent_overrides', 'There are no additional user predictions'),
                        (2, 'opening_hours_changes', 'There are currently no changes in opening hours'),
                        (5, 'unusual_forecasts',
                         'There are currently no unusual predictions that deviate more than 50% since the last prediction'))
           m(section_no, section, message))
SELECT CAST(TIMESTAMP '${as_of}' AS DATE) AS run_date, CAST(section_no AS INTEGER) AS section_no, section,
       CAST(row_no AS BIGINT) AS row_no, restaurant, payload, CAST(NULL AS VARCHAR) AS message
FROM rows
UNION ALL
SELECT CAST(TIMESTAMP '${as_of}' AS DATE), CAST(section_no AS INTEGER), section, CAST(0 AS BIGINT), NULL, NULL, message
FROM messages m WHERE NOT EXISTS (SELECT 1 FROM rows r WHERE r.section_no = m.section_no)
