-- needs: clean
SELECT order_id, min(customer_id) AS customer_id, min(order_date) AS order_date FROM clean GROUP BY order_id
