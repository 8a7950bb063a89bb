-- needs: sales
SELECT year, month, count(*) AS lines, CAST(sum(qty_cartons) AS BIGINT) AS cartons,
       CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue, CAST(sum(margin) AS DECIMAL(38,2)) AS margin
FROM sales GROUP BY 1, 2
