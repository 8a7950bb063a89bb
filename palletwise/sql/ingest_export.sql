-- needs: clean
SELECT order_id, customer_id, order_date, product_id, qty_cartons, unit_price, unit_cost FROM clean
