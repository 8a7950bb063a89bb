-- needs: sales
SELECT region, CAST(rank AS INTEGER) AS rank, customer_id, margin FROM (
  SELECT region, customer_id, margin, row_number() OVER (PARTITION BY region ORDER BY margin DESC NULLS LAST, customer_id) AS rank
  FROM (SELECT region, customer_id, CAST(sum(margin) AS DECIMAL(38,2)) AS margin FROM sales GROUP BY 1, 2)
) WHERE rank <= 10
