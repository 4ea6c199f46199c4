-- Day by day up to the day after the last date of the table, which only rules without end reach.
WITH horizon AS (
  SELECT min(start_date) AS first_day, greatest(max(start_date), max(end_date)) + 1 AS last_day FROM opening_hours
), days AS (
  SELECT unnest(generate_series(first_day::TIMESTAMP, last_day::TIMESTAMP, INTERVAL 1 DAY))::DATE AS day FROM horizon
), in_force AS (
  SELECT restaurant_id, day_of_week, day, id, start_hour, end_hour
  FROM opening_hours JOIN days ON day >= start_date AND (end_date IS NULL OR day <= end_date)
  QUALIFY row_number() OVER (PARTITION BY restaurant_id, day_of_week, day
                             ORDER BY start_date DESC, id DESC, start_hour DESC NULLS LAST, end_hour DESC NULLS LAST) = 1
), stretches AS (
  SELECT *, day - row_number() OVER (PARTITION BY restaurant_id, day_of_week, id, start_hour, end_hour ORDER BY day)::INT AS stretch
  FROM in_force
)
SELECT restaurant_id, day_of_week, min(day) AS from_date, CASE WHEN max(day) < any_value(last_day) THEN max(day) END AS to_date,
       id AS opening_hours_id, start_hour, end_hour
FROM stretches, horizon GROUP BY restaurant_id, day_of_week, id, start_hour, end_hour, stretch
