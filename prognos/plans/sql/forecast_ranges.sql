WITH forecasts AS (
  SELECT restaurant, date, total_gross AS forecast FROM predictions WHERE created_at < date::TIMESTAMP
  QUALIFY row_number() OVER (PARTITION BY restaurant, date ORDER BY created_at DESC, id DESC) = 1
), days AS (
  SELECT f.*, (SELECT sum(total_net) FROM sales_data s WHERE s.restaurant = f.restaurant AND gastronomic_day = date) AS sales,
         date <= '${as_of}'::DATE - 8 AS past
  FROM forecasts f WHERE forecast > 0
), bounds AS (
  SELECT restaurant, count(*) AS n, quantile_cont(sales::DOUBLE / forecast::DOUBLE, [0.1, 0.9]) AS q
  FROM days WHERE past AND sales IS NOT NULL GROUP BY ROLLUP (restaurant)
), ranges AS (
  SELECT restaurant, date, forecast, coalesce(own.q, everyone.q) AS q, sales
  FROM days LEFT JOIN (FROM bounds WHERE n >= 20 AND restaurant IS NOT NULL) own USING (restaurant)
            LEFT JOIN (FROM bounds WHERE restaurant IS NULL) everyone ON true
  WHERE NOT past
)
SELECT restaurant, date, forecast, forecast::DOUBLE * q[1] AS low, forecast::DOUBLE * q[2] AS high, sales::DECIMAL(28, 2) AS sales,
       sales::DOUBLE BETWEEN forecast::DOUBLE * q[1] AND forecast::DOUBLE * q[2] AS inside
FROM ranges
