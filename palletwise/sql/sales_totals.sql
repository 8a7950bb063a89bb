-- needs: sales
SELECT count(*) AS lines, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue, CAST(sum(margin) AS DECIMAL(38,2)) AS margin,
       CAST(sum(qty_cartons) AS BIGINT) AS cartons
FROM sales
