-- needs: clean headers calendar
SELECT 'orders.customer_id' AS foreign_key, count(*) AS orphans FROM headers h WHERE h.customer_id IS NOT NULL AND h.customer_id NOT IN (SELECT customer_id FROM customers)
UNION ALL SELECT 'orders.order_date', count(*) FROM headers h WHERE h.order_date IS NOT NULL AND h.order_date NOT IN (SELECT date FROM calendar)
UNION ALL SELECT 'order_lines.order_id', count(*) FROM clean l WHERE l.order_id IS NOT NULL AND l.order_id NOT IN (SELECT order_id FROM headers)
UNION ALL SELECT 'order_lines.product_id', count(*) FROM clean l WHERE l.product_id IS NOT NULL AND l.product_id NOT IN (SELECT product_id FROM products)
UNION ALL SELECT 'products.supplier_id', count(*) FROM products p WHERE p.supplier_id IS NOT NULL AND p.supplier_id NOT IN (SELECT supplier_id FROM suppliers)
UNION ALL SELECT 'deliveries.order_id', count(*) FROM deliveries d WHERE d.order_id IS NOT NULL AND d.order_id NOT IN (SELECT order_id FROM headers)
UNION ALL SELECT 'stock_counts.product_id', count(*) FROM stock_counts s WHERE s.product_id IS NOT NULL AND s.product_id NOT IN (SELECT product_id FROM products)
UNION ALL SELECT 'stock_counts.count_date', count(*) FROM stock_counts s WHERE s.count_date IS NOT NULL AND s.count_date NOT IN (SELECT date FROM calendar)
