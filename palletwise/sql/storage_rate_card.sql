SELECT c.count_id, c.product_id, p.category, CAST(coalesce(r.cost_per_pallet_day, 3.50) AS DECIMAL(12,2)) AS cost_per_pallet_day
FROM stock_counts c LEFT JOIN products p ON p.product_id = c.product_id LEFT JOIN storage_rates r ON r.category = p.category
