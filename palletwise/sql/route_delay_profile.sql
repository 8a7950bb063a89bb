-- needs: perf
SELECT route, y AS year, m AS month, n AS deliveries,
       CASE WHEN dn > 0 THEN CAST(CAST(sign(ds) * ((2 * abs(ds) + dn) // (2 * dn)) AS DECIMAL(38,2)) * 0.01 AS DECIMAL(12,2)) END AS mean_delay_hours,
       CASE WHEN otn > 0 THEN CAST(CAST((2000 * ot + otn) // (2 * otn) AS DECIMAL(18,1)) * 0.1 AS DECIMAL(4,1)) END AS on_time_pct
FROM (
  SELECT route, CAST(year(order_date) AS INTEGER) AS y, CAST(month(order_date) AS INTEGER) AS m, count(*) AS n,
         CAST(sum(delay_hours) * 100 AS HUGEINT) AS ds, count(delay_hours) AS dn,
         count(*) FILTER (WHERE on_time) AS ot, count(on_time) AS otn
  FROM perf GROUP BY 1, 2, 3
)
