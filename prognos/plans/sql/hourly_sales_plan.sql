WITH amounts AS (
  SELECT restaurant, date, total_gross AS amount, 'override' AS source, 1 AS place FROM user_predictions WHERE created_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY restaurant, date ORDER BY created_at DESC, id DESC) = 1
  UNION ALL
  (SELECT restaurant, date, total_gross, 'forecast', 2 FROM predictions WHERE created_at IS NOT NULL
   QUALIFY row_number() OVER (PARTITION BY restaurant, date ORDER BY created_at DESC, id DESC) = 1)
), day_amounts AS (
  SELECT * FROM amounts WHERE amount IS NOT NULL QUALIFY row_number() OVER (PARTITION BY restaurant, date ORDER BY place) = 1
), weights AS (
  SELECT restaurant, date, hour, total_gross AS weight FROM predictions_by_hour WHERE created_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY restaurant, date, hour ORDER BY created_at DESC, id DESC) = 1
), rules AS (
  SELECT r.id AS restaurant_id, r.name AS restaurant, d.date, d.amount, d.source, o.start_hour, o.end_hour
  FROM day_amounts d JOIN restaurants r ON r.name = d.restaurant
  JOIN opening_hours o ON o.restaurant_id = r.id AND o.day_of_week = isodow(d.date) - 1
                      AND o.start_date <= d.date AND (o.end_date IS NULL OR o.end_date >= d.date)
  WHERE d.amount > 0
  QUALIFY row_number() OVER (PARTITION BY r.id, d.date ORDER BY o.start_date DESC, o.id DESC) = 1
), shares AS (
  SELECT rules.*, hour, round(amount::DOUBLE * (sum(weight) OVER (PARTITION BY restaurant_id, date ORDER BY hour)::DOUBLE
                                               / sum(weight) OVER (PARTITION BY restaurant_id, date)::DOUBLE), 2)::DECIMAL(18, 2) AS running
  FROM rules JOIN weights USING (restaurant, date) WHERE weight > 0 AND hour >= start_hour AND hour < end_hour
)
SELECT restaurant_id, restaurant, date, hour,
       running - coalesce(lag(running) OVER (PARTITION BY restaurant_id, date ORDER BY hour), 0) AS amount, source
FROM shares
