-- needs: headers
SELECT order_id, customer_id, order_date, 'accounting_import' AS source, 'fulfilled' AS status FROM headers
