-- needs: clean calendar
SELECT cu.channel, p.category, CAST(sum((l.unit_price - l.unit_cost) * l.qty_cartons) AS DECIMAL(38,2)) AS margin
FROM clean l
JOIN customers cu ON cu.customer_id = l.customer_id
JOIN products p ON p.product_id = l.product_id
JOIN calendar cal ON cal.date = l.order_date
GROUP BY 1, 2
ORDER BY margin DESC NULLS LAST, channel, category
LIMIT 10
