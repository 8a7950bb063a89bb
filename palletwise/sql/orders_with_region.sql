-- needs: headers
SELECT h.order_id, h.order_date, h.customer_id, c.region FROM headers h JOIN customers c ON c.customer_id = h.customer_id
