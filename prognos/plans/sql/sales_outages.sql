WITH days AS (
  SELECT r.id AS restaurant_id, r.name AS restaurant,
         unnest(generate_series(min(gastronomic_day)::TIMESTAMP, '${as_of}'::DATE - INTERVAL 1 DAY, INTERVAL 1 DAY))::DATE AS day
  FROM (SELECT DISTINCT id, name FROM restaurants) r JOIN sales_data s ON s.restaurant = r.name GROUP BY r.id, r.name
), rules AS (
  SELECT days.*, start_hour, end_hour
  FROM days JOIN opening_hours o ON o.restaurant_id = days.restaurant_id AND o.day_of_week = isodow(day) - 1
                                AND start_date <= day AND (end_date IS NULL OR end_date >= day)
  QUALIFY row_number() OVER (PARTITION BY days.restaurant_id, day
                             ORDER BY start_date DESC, o.id DESC, start_hour DESC NULLS LAST, end_hour DESC NULLS LAST) = 1
), hours AS (
  SELECT restaurant_id, restaurant, day, h, NOT EXISTS (
           FROM sales_data s WHERE s.restaurant = rules.restaurant AND s.gastronomic_day = day AND s.hour = h) AS silent
  FROM rules JOIN range(0, 24) t(h) ON h >= start_hour AND h < end_hour
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY restaurant_id ORDER BY day, h)
          - row_number() OVER (PARTITION BY restaurant_id, silent ORDER BY day, h) AS run,
         row_number() OVER (PARTITION BY restaurant_id ORDER BY day DESC, h DESC) = 1 AS is_last
  FROM hours
)
SELECT restaurant_id, restaurant, min(day + to_hours(h)) AS start_at, max(day + to_hours(h + 1)) AS end_at,
       count(*) AS open_hours, bool_or(is_last) AS ongoing
FROM numbered WHERE silent GROUP BY restaurant_id, restaurant, run HAVING count(*) >= 4
