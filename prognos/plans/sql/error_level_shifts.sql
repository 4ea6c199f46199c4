WITH forecasts AS (
  SELECT restaurant, date, total_gross FROM predictions WHERE created_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY restaurant, date ORDER BY created_at DESC, id DESC) = 1
), errors AS (
  SELECT restaurant, date AS day, (sum(total_net)::DOUBLE - any_value(forecasts.total_gross)) / any_value(forecasts.total_gross) * 100 AS error
  FROM sales_data JOIN forecasts USING (restaurant) WHERE gastronomic_day = date AND forecasts.total_gross <> 0
  GROUP BY ALL HAVING sum(total_net) IS NOT NULL
), splits AS (
  SELECT s.restaurant, s.day, count(*) AS days,
         avg(e.error) FILTER (e.day < s.day) AS error_before, avg(e.error) FILTER (e.day >= s.day) AS error_after,
         1 - (var_pop(e.error) FILTER (e.day < s.day) * count(*) FILTER (e.day < s.day)
              + var_pop(e.error) FILTER (e.day >= s.day) * count(*) FILTER (e.day >= s.day)) / (var_pop(e.error) * count(*)) AS explained
  FROM errors s JOIN errors e USING (restaurant) GROUP BY ALL
  HAVING count(*) FILTER (e.day < s.day) >= 5 AND count(*) FILTER (e.day >= s.day) >= 5 AND min(e.error) < max(e.error)
)
SELECT restaurant, days, day AS shift_day, error_before, error_after, explained FROM splits
QUALIFY row_number() OVER (PARTITION BY restaurant ORDER BY explained DESC, day) = 1
