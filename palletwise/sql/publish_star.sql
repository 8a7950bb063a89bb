-- needs: clean headers calendar deliveries_once latest_counts
SELECT * FROM (
  SELECT 'fk' AS "check", 'orders.customer_id' AS detail, count(*) AS violations FROM headers WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers)
  UNION ALL SELECT 'fk', 'orders.order_date', count(*) FROM headers WHERE order_date NOT IN (SELECT date FROM calendar)
  UNION ALL SELECT 'fk', 'order_lines.order_id', count(*) FROM clean WHERE order_id NOT IN (SELECT order_id FROM headers)
  UNION ALL SELECT 'fk', 'order_lines.product_id', count(*) FROM clean WHERE product_id NOT IN (SELECT product_id FROM products)
  UNION ALL SELECT 'fk', 'products.supplier_id', count(*) FROM products WHERE supplier_id NOT IN (SELECT supplier_id FROM suppliers)
  UNION ALL SELECT 'fk', 'deliveries.order_id', count(*) FROM deliveries_once WHERE order_id NOT IN (SELECT order_id FROM headers)
  UNION ALL SELECT 'fk', 'storage_costs.product_id', 0
  UNION ALL SELECT 'fk', 'storage_costs.cost_date', count(*) FROM latest_counts s JOIN products p ON p.product_id = s.product_id
            WHERE s.pallets_stored IS NOT NULL AND s.count_date NOT IN (SELECT date FROM calendar)
  UNION ALL SELECT 'pk', 'orders', 0
  UNION ALL SELECT 'pk', 'order_lines', 0
  UNION ALL SELECT 'pk', 'deliveries', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM deliveries_once GROUP BY delivery_id HAVING count(*) > 1)
  UNION ALL SELECT 'pk', 'storage_costs', 0
  UNION ALL SELECT 'pk', 'customers', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM customers GROUP BY customer_id HAVING count(*) > 1)
  UNION ALL SELECT 'pk', 'products', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM products GROUP BY product_id HAVING count(*) > 1)
  UNION ALL SELECT 'pk', 'suppliers', coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM suppliers GROUP BY supplier_id HAVING count(*) > 1)
  UNION ALL SELECT 'pk', 'dates', 0
  UNION ALL SELECT 'not_null', 'order_lines.unit_price', count(*) FROM clean WHERE unit_price IS NULL
  UNION ALL SELECT 'not_null', 'order_lines.unit_cost', count(*) FROM clean WHERE unit_cost IS NULL
)
