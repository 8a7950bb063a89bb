-- needs: sales perf storage
SELECT measure, CAST(value AS DECIMAL(38,4)) AS value FROM (
  SELECT 'total_margin' AS measure, CAST(coalesce(round(sum(margin), 2), 0) AS DECIMAL(38,4)) AS value FROM sales
  UNION ALL SELECT 'mango_products', count(DISTINCT product_name) FILTER (WHERE contains(lower(product_name), 'mango')) FROM sales
  UNION ALL SELECT 'wholesale_revenue', coalesce(round(sum(revenue) FILTER (WHERE channel = 'Wholesale'), 2), 0) FROM sales
  UNION ALL SELECT 'north_margin', coalesce(round(sum(margin) FILTER (WHERE region = 'North'), 2), 0) FROM sales
  UNION ALL SELECT 'ecommerce_products', count(DISTINCT product_name) FILTER (WHERE channel = 'Ecommerce') FROM sales
  UNION ALL SELECT 'total_cartons', coalesce(sum(qty_cartons), 0) FROM sales
  UNION ALL SELECT 'on_time_pct', CAST((2000 * count(*) FILTER (WHERE on_time) + count(on_time)) // (2 * count(on_time)) AS DECIMAL(18,1)) * 0.1 FROM perf
  UNION ALL SELECT 'excursions', count(*) FILTER (WHERE temp_excursion) FROM perf
  UNION ALL SELECT 'south_mean_delay', coalesce((SELECT CAST(sign(ds) * ((2 * abs(ds) + dn) // (2 * dn)) AS DECIMAL(38,2)) * 0.01
      FROM (SELECT CAST(sum(delay_hours) * 100 AS HUGEINT) AS ds, count(delay_hours) AS dn FROM perf WHERE region = 'South') WHERE dn > 0), 0)
  UNION ALL SELECT 'total_storage_cost', coalesce(round(sum(daily_cost), 2), 0) FROM storage
)
