-- Sales and forecast of every site and day as known at each run of the month, and the runs at which they changed.
WITH runs AS (SELECT CAST(r AS DATE) AS run_date, r + (TIMESTAMP '${as_of}' - CAST(TIMESTAMP '${as_of}' AS DATE)) AS run_at
              FROM generate_series(date_trunc('month', TIMESTAMP '${as_of}'), TIMESTAMP '${as_of}', INTERVAL 1 DAY) t(r)),
sold AS (SELECT run_date, restaurant, gastronomic_day AS day, CAST(SUM(total_net) AS DECIMAL(28,2)) AS sales
         FROM runs JOIN sales_data ON loaded_at <= run_at WHERE restaurant IS NOT NULL GROUP BY ALL),
issued AS (SELECT run_date, restaurant, date AS day, total_gross AS forecast
           FROM runs JOIN predictions ON created_at <= run_at WHERE restaurant IS NOT NULL
           QUALIFY ROW_NUMBER() OVER (PARTITION BY run_date, restaurant, date ORDER BY created_at DESC, id DESC, total_gross DESC NULLS LAST) = 1),
states AS (SELECT *, LAG(run_date) OVER w IS NULL OR sales IS DISTINCT FROM LAG(sales) OVER w
                     OR forecast IS DISTINCT FROM LAG(forecast) OVER w AS changed
           FROM sold FULL JOIN issued USING (run_date, restaurant, day)
           WINDOW w AS (PARTITION BY restaurant, day ORDER BY run_date)),
latest AS (SELECT restaurant, day, sales, forecast FROM states WHERE run_date = CAST(TIMESTAMP '${as_of}' AS DATE))
SELECT restaurant, day, ANY_VALUE(l.sales) AS sales, ANY_VALUE(l.forecast) AS forecast,
       ANY_VALUE(ABS(CAST(l.sales - l.forecast AS DOUBLE) / NULLIF(l.forecast, 0)) * 100) AS abs_pct_error,
       MIN(run_date) AS first_run, MAX(run_date) AS last_change, COUNT(*) AS changes
FROM latest l JOIN states s USING (restaurant, day) WHERE changed GROUP BY restaurant, day
