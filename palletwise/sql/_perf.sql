-- needs: headers deliveries_once
SELECT d.delivery_id, d.order_id, h.order_date, cu.region, cu.channel, d.route, d.dispatched_at, d.planned_eta, d.delivered_at,
       CAST(CAST(sign(epoch_us(d.delivered_at) - epoch_us(d.planned_eta))
                 * ((2 * abs(epoch_us(d.delivered_at) - epoch_us(d.planned_eta)) + 36000000) // 72000000) AS DECIMAL(18,2)) * 0.01 AS DECIMAL(12,2)) AS delay_hours,
       d.delivered_at <= d.planned_eta + INTERVAL 2 HOUR AS on_time,
       d.temp_excursion
FROM deliveries_once d
JOIN headers h ON h.order_id = d.order_id
JOIN customers cu ON cu.customer_id = h.customer_id
