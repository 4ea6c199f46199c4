WITH phases AS (
  SELECT 'test' AS phase, '${as_of}'::DATE - 7 AS first_day, '${as_of}'::DATE - 1 AS last_day
  UNION ALL SELECT 'future', '${as_of}'::DATE, '${as_of}'::DATE + 13
), days AS (
  SELECT restaurant, gastronomic_day AS day, sum(total_net) AS sales FROM sales_data WHERE restaurant IS NOT NULL GROUP BY ALL
), targets AS (
  SELECT phase, first_day, restaurant, unnest(generate_series(first_day::TIMESTAMP, last_day::TIMESTAMP, INTERVAL 1 DAY))::DATE AS date
  FROM phases JOIN days ON day BETWEEN first_day - 28 AND first_day - 1 AND sales IS NOT NULL GROUP BY phase, first_day, last_day, restaurant
), expected AS (
  SELECT t.phase, t.first_day, t.restaurant, t.date,
         greatest(coalesce(avg(d.sales) FILTER (isodow(d.day) = isodow(t.date)), avg(d.sales)), 0) AS challenger
  FROM targets t JOIN days d ON d.restaurant = t.restaurant AND d.day BETWEEN t.first_day - 56 AND t.first_day - 1 GROUP BY ALL
)
SELECT phase, e.restaurant, e.date, challenger,
       (SELECT arg_max(ROW(p.total_gross), ROW(p.created_at, p.id)) FROM predictions p
        WHERE p.restaurant = e.restaurant AND p.date = e.date AND p.created_at < e.first_day::TIMESTAMP)[1] AS issued, sales
FROM expected e LEFT JOIN days d ON d.restaurant = e.restaurant AND d.day = e.date
