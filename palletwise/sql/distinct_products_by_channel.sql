-- needs: sales
SELECT channel, count(DISTINCT product_name) AS products FROM sales GROUP BY 1
