SELECT 'export_rows' AS table_name, count(*) AS rows FROM export_rows UNION ALL
SELECT 'products', count(*) FROM products UNION ALL SELECT 'suppliers', count(*) FROM suppliers UNION ALL
SELECT 'storage_rates', count(*) FROM storage_rates UNION ALL SELECT 'customers', count(*) FROM customers UNION ALL
SELECT 'deliveries', count(*) FROM deliveries UNION ALL SELECT 'stock_counts', count(*) FROM stock_counts UNION ALL
SELECT 'query_audit', count(*) FROM query_audit UNION ALL SELECT 'eval_runs', count(*) FROM eval_runs UNION ALL
SELECT 'narrations', count(*) FROM narrations UNION ALL SELECT 'search_requests', count(*) FROM search_requests
