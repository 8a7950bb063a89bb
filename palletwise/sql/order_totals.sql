-- needs: clean
SELECT order_id, count(*) AS lines, CAST(sum(qty_cartons) AS BIGINT) AS cartons,
       CAST(coalesce(sum(unit_price * qty_cartons), 0) AS DECIMAL(38,2)) AS order_value
FROM clean GROUP BY 1
