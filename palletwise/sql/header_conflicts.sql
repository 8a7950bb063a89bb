-- needs: clean
SELECT order_id, count(DISTINCT customer_id) AS customers, count(DISTINCT order_date) AS dates FROM clean
GROUP BY 1 HAVING count(DISTINCT customer_id) > 1 OR count(DISTINCT order_date) > 1
