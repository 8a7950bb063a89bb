-- needs: clean sales deliveries_once perf latest_counts storage
SELECT 'sales_margin' AS view_name, (SELECT count(*) FROM clean) AS fact_rows, (SELECT count(*) FROM sales) AS view_rows,
       CAST((SELECT coalesce(sum(qty_cartons), 0) FROM clean) AS DECIMAL(38,2)) AS fact_total,
       CAST((SELECT coalesce(sum(qty_cartons), 0) FROM sales) AS DECIMAL(38,2)) AS view_total
UNION ALL
SELECT 'delivery_performance', (SELECT count(*) FROM deliveries_once), (SELECT count(*) FROM perf),
       CAST((SELECT count(*) FILTER (WHERE temp_excursion) FROM deliveries_once) AS DECIMAL(38,2)),
       CAST((SELECT count(*) FILTER (WHERE temp_excursion) FROM perf) AS DECIMAL(38,2))
UNION ALL
SELECT 'storage_cost',
       (SELECT count(*) FROM latest_counts s JOIN products p ON p.product_id = s.product_id WHERE s.pallets_stored IS NOT NULL),
       (SELECT count(*) FROM storage),
       CAST((SELECT coalesce(sum(s.pallets_stored), 0) FROM latest_counts s JOIN products p ON p.product_id = s.product_id WHERE s.pallets_stored IS NOT NULL) AS DECIMAL(38,2)),
       CAST((SELECT coalesce(sum(pallets_stored), 0) FROM storage) AS DECIMAL(38,2))
