SELECT p.product_id, CAST(d.d AS DATE) AS date,
       EXISTS (SELECT 1 FROM stock_counts s WHERE s.product_id = p.product_id AND s.count_date = CAST(d.d AS DATE)
               AND s.pallets_stored IS NOT NULL AND s.pallets_stored > 0) AS held
FROM products p CROSS JOIN range(DATE '2024-01-01', DATE '2026-01-01', INTERVAL 1 DAY) d(d)
