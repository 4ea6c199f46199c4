-- Daily totals per site and business day, NULL site included, every loaded row counted.
SELECT restaurant, gastronomic_day, CAST(SUM(total_net) AS DECIMAL(28,2)) AS total_net,
       CAST(SUM(total_gross) AS DECIMAL(28,2)) AS total_gross, CAST(COUNT(*) AS BIGINT) AS batches
FROM sales_data GROUP BY ALL
