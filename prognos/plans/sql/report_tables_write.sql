-- Rows of each of the seven reports of the run.
SELECT 'feed_freshness' AS report, CAST(TIMESTAMP '${as_of}' AS DATE) AS run_date,
       CAST((SELECT COUNT(*) FROM (${report_feed_freshness})) AS BIGINT) AS rows
UNION ALL SELECT 'opening_hours_changes', CAST(TIMESTAMP '${as_of}' AS DATE), (SELECT COUNT(*) FROM (${report_opening_hours_changes}))
UNION ALL SELECT 'unusual_forecasts', CAST(TIMESTAMP '${as_of}' AS DATE), (SELECT COUNT(*) FROM (${report_unusual_forecasts}))
UNION ALL SELECT 'forecast_drift', CAST(TIMESTAMP '${as_of}' AS DATE), (SELECT COUNT(*) FROM (${report_forecast_drift}))
UNION ALL SELECT 'trailing_sales_vs_forecast', CAST(TIMESTAMP '${as_of}' AS DATE), (SELECT COUNT(*) FROM (${report_trailing_sales_vs_forecast}))
UNION ALL SELECT 'recent_overrides', CAST(TIMESTAMP '${as_of}' AS DATE), (SELECT COUNT(*) FROM (${report_recent_overrides}))
UNION ALL SELECT 'month_to_date_error', CAST(TIMESTAMP '${as_of}' AS DATE), (SELECT COUNT(*) FROM (${report_month_to_date_error}))
