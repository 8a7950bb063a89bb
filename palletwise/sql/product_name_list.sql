-- needs: sales
SELECT category, count(DISTINCT product_name) AS products, string_agg(DISTINCT product_name, ', ' ORDER BY product_name) AS names
FROM sales GROUP BY 1
