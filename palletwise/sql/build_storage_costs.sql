-- needs: latest_counts
SELECT row_number() OVER (ORDER BY s.count_date, s.warehouse_id, s.product_id) AS storage_cost_id,
       s.warehouse_id, s.product_id, s.count_date AS cost_date, s.pallets_stored,
       CAST(coalesce(r.cost_per_pallet_day, 3.50) AS DECIMAL(12,2)) AS cost_per_pallet_day,
       CAST(s.pallets_stored * CAST(coalesce(r.cost_per_pallet_day, 3.50) AS DECIMAL(12,2)) AS DECIMAL(23,4)) AS daily_cost
FROM latest_counts s JOIN products p ON p.product_id = s.product_id LEFT JOIN storage_rates r ON r.category = p.category
WHERE s.pallets_stored IS NOT NULL
