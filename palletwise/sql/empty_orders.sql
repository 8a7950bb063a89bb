-- needs: clean
SELECT DISTINCT order_id FROM deliveries WHERE order_id NOT IN (SELECT order_id FROM clean WHERE order_id IS NOT NULL)
