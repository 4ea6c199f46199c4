-- Sales rows present more than once, NULL equal to NULL.
SELECT gastronomic_day, restaurant, hour, total_net, total_gross, guests, loaded_at,
       CAST(COUNT(*) AS BIGINT) AS copies, CAST(total_net * (COUNT(*) - 1) AS DECIMAL(28,2)) AS extra_net
FROM sales_data
GROUP BY gastronomic_day, restaurant, hour, total_net, total_gross, guests, loaded_at
HAVING COUNT(*) > 1
