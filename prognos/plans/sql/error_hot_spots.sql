WITH forecasts AS (
  SELECT restaurant, date, product_group, quantity FROM product_mix_predictions WHERE created_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY restaurant, date, product_group ORDER BY created_at DESC, id DESC) = 1
), sold AS (
  SELECT restaurant, gastronomic_day AS date, product_group, sum(quantity) AS sold FROM product_sales GROUP BY ALL
), keys AS (
  SELECT (SELECT arg_min(company, id) FROM restaurants r WHERE r.name = f.restaurant) AS company, f.restaurant,
         isodow(f.date)::INT AS weekday, f.product_group, f.quantity AS forecast,
         abs(CASE WHEN s.restaurant IS NULL THEN 0 ELSE s.sold END - f.quantity) AS error
  FROM forecasts f LEFT JOIN sold s USING (restaurant, date, product_group)
  WHERE f.quantity > 0 AND f.restaurant IN (SELECT name FROM restaurants)
    AND (f.restaurant, f.date) IN (SELECT (restaurant, date) FROM sold)
), slices AS (
  SELECT company, restaurant, weekday, product_group, sum(forecast)::BIGINT AS forecast, sum(error)::BIGINT AS error,
         sum(error)::DOUBLE / sum(forecast)::DOUBLE AS rate
  FROM keys WHERE error IS NOT NULL GROUP BY CUBE (company, restaurant, weekday, product_group)
), overall AS (
  SELECT rate AS usual FROM slices WHERE company IS NULL AND restaurant IS NULL AND weekday IS NULL AND product_group IS NULL
), hot AS (
  SELECT s.* FROM slices s JOIN slices w
    ON (w.company IS NULL OR w.company = s.company) AND (w.restaurant IS NULL OR w.restaurant = s.restaurant)
   AND (w.weekday IS NULL OR w.weekday = s.weekday) AND (w.product_group IS NULL OR w.product_group = s.product_group)
  GROUP BY ALL HAVING count(*) FILTER (w.rate >= s.rate) = 1
     AND (s.company IS NOT NULL OR s.restaurant IS NOT NULL OR s.weekday IS NOT NULL OR s.product_group IS NOT NULL)
)
SELECT company, restaurant, weekday, product_group, forecast, error, error - forecast * usual AS excess
FROM hot, overall QUALIFY rank() OVER (ORDER BY excess DESC) <= 50
