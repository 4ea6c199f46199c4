-- Seven-day sales against latest forecasts ending on every sales day of every site.
WITH ends AS (SELECT DISTINCT restaurant, gastronomic_day AS e FROM sales_data WHERE restaurant IS NOT NULL),
m AS (SELECT restaurant, date, MAX(created_at) AS t FROM predictions GROUP BY restaurant, date),
latest AS (SELECT p.restaurant, p.date, p.total_gross
           FROM predictions p JOIN m ON m.restaurant = p.restaurant AND m.date = p.date AND m.t = p.created_at),
sa AS (SELECT e.restaurant, e.e, SUM(s.total_net) AS sales
       FROM ends e JOIN sales_data s ON s.restaurant = e.restaurant AND s.gastronomic_day BETWEEN e.e - 6 AND e.e
       GROUP BY e.restaurant, e.e),
fc AS (SELECT e.restaurant, e.e, SUM(l.total_gross) AS forecast, COUNT(*) AS n
       FROM ends e JOIN latest l ON l.restaurant = e.restaurant AND l.date BETWEEN e.e - 6 AND e.e
       GROUP BY e.restaurant, e.e)
SELECT sa.restaurant, sa.e - 6 AS from_date, sa.e AS to_date, CAST(sa.sales AS DECIMAL(28,2)) AS sales,
       CAST(fc.forecast AS DECIMAL(28,2)) AS forecast,
       round_even(CAST(sa.sales - fc.forecast AS DOUBLE) / CAST(NULLIF(sa.sales, 0) AS DOUBLE) * 100, 2) AS percentage_change
FROM sa JOIN fc ON fc.restaurant = sa.restaurant AND fc.e = sa.e
