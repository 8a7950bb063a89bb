-- needs: clean headers calendar
SELECT l.order_id, h.customer_id, h.order_date, cal.year, cal.quarter, cal.month, cal.month_name,
       cu.channel, cu.region, cu.city, p.category, p.product_name, p.brand,
       l.qty_cartons, l.unit_price, l.unit_cost,
       l.unit_price * l.qty_cartons AS revenue, l.unit_cost * l.qty_cartons AS cost,
       (l.unit_price - l.unit_cost) * l.qty_cartons AS margin
FROM clean l
JOIN headers h ON h.order_id = l.order_id
JOIN customers cu ON cu.customer_id = h.customer_id
JOIN products p ON p.product_id = l.product_id
JOIN calendar cal ON cal.date = h.order_date
