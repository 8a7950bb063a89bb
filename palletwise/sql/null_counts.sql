-- needs: clean
SELECT * FROM (
  SELECT 'order_id' AS column_name, count(*) FILTER (WHERE order_id IS NULL) AS nulls FROM clean UNION ALL
  SELECT 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM clean UNION ALL
  SELECT 'order_date', count(*) FILTER (WHERE order_date IS NULL) FROM clean UNION ALL
  SELECT 'product_id', count(*) FILTER (WHERE product_id IS NULL) FROM clean UNION ALL
  SELECT 'qty_cartons', count(*) FILTER (WHERE qty_cartons IS NULL) FROM clean UNION ALL
  SELECT 'unit_price', count(*) FILTER (WHERE unit_price IS NULL) FROM clean UNION ALL
  SELECT 'unit_cost', count(*) FILTER (WHERE unit_cost IS NULL) FROM clean
)
