-- needs: flagged
SELECT ord_id AS order_id, cust_id AS customer_id, parsed_date AS order_date, matched_product_id AS product_id,
       qty AS qty_cartons, price AS unit_price, cost AS unit_cost
FROM flagged
WHERE qty IS NOT NULL AND matched_product_id IS NOT NULL AND parsed_date IS NOT NULL
