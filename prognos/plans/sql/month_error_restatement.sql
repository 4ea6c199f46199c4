-- Month-to-date errors of every run day of the month, from the rows known at the run and from all rows.
WITH runs AS (SELECT CAST(r AS DATE) AS run_date, r + (TIMESTAMP '${as_of}' - CAST(TIMESTAMP '${as_of}' AS DATE)) AS run_at,
                     CAST(date_trunc('month', r - INTERVAL 1 DAY) AS DATE) AS from_date, CAST(r AS DATE) - 1 AS to_date
              FROM generate_series(date_trunc('month', TIMESTAMP '${as_of}'), TIMESTAMP '${as_of}', INTERVAL 1 DAY) t(r)),
sides AS (SELECT *, run_at AS known_at, 'reported' AS side FROM runs
          UNION ALL SELECT *, TIMESTAMP '9999-01-01', 'final' FROM runs),
daily AS (SELECT r.side, r.run_date, s.restaurant, s.gastronomic_day AS day, SUM(s.total_net) AS sales
          FROM sides r JOIN sales_data s ON s.gastronomic_day BETWEEN r.from_date AND r.to_date
               AND (s.loaded_at <= r.known_at OR r.side = 'final')
          WHERE s.restaurant IN (SELECT restaurant FROM monitored_restaurants) GROUP BY ALL),
latest AS (SELECT r.side, r.run_date, p.restaurant, p.date AS day, p.total_gross AS f
           FROM sides r JOIN predictions p ON p.date BETWEEN r.from_date AND r.to_date AND p.created_at <= r.known_at
           WHERE p.restaurant IN (SELECT restaurant FROM monitored_restaurants)
           QUALIFY RANK() OVER (PARTITION BY r.side, r.run_date, p.restaurant, p.date ORDER BY p.created_at DESC) = 1),
figures AS (SELECT d.side, d.run_date, d.restaurant, CAST(SUM(sales) AS DECIMAL(28,2)) AS sales,
                   CAST(SUM(f) AS DECIMAL(28,2)) AS forecast,
                   CAST(round_even(AVG(ABS(CAST(sales - f AS DOUBLE) / CAST(f AS DOUBLE)) * 100), 2) AS DECIMAL(38,2)) AS error
            FROM daily d JOIN latest l USING (side, run_date, restaurant, day)
            WHERE sales IS NOT NULL AND f <> 0 GROUP BY ALL)
SELECT run_date, restaurant, ANY_VALUE(from_date) AS from_date, ANY_VALUE(to_date) AS to_date,
       MAX(sales) FILTER (side = 'reported') AS reported_sales, MAX(forecast) FILTER (side = 'reported') AS reported_forecast,
       MAX(error) FILTER (side = 'reported') AS reported_error, MAX(sales) FILTER (side = 'final') AS final_sales,
       MAX(forecast) FILTER (side = 'final') AS final_forecast, MAX(error) FILTER (side = 'final') AS final_error
FROM figures JOIN runs USING (run_date) GROUP BY run_date, restaurant
