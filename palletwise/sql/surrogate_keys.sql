-- needs: clean
SELECT row_number() OVER (ORDER BY order_id NULLS FIRST, product_id NULLS FIRST, qty_cartons NULLS FIRST, unit_price NULLS FIRST, unit_cost NULLS FIRST) AS order_line_id,
       order_id, product_id, qty_cartons, unit_price, unit_cost
FROM clean
