-- needs: perf
SELECT n AS deliveries,
       CAST(CAST(sign(ds) * ((2 * abs(ds) + dn) // (2 * dn)) AS DECIMAL(38,2)) * 0.01 AS DECIMAL(12,2)) AS mean_delay_hours,
       CAST(CAST((2000 * ot + otn) // (2 * otn) AS DECIMAL(18,1)) * 0.1 AS DECIMAL(4,1)) AS on_time_pct,
       b AS breaches,
       CAST(CAST((2000 * b + n) // (2 * n) AS DECIMAL(18,1)) * 0.1 AS DECIMAL(4,1)) AS breach_pct
FROM (
  SELECT count(*) AS n, CAST(sum(delay_hours) * 100 AS HUGEINT) AS ds, count(delay_hours) AS dn,
         count(*) FILTER (WHERE on_time) AS ot, count(on_time) AS otn, count(*) FILTER (WHERE temp_excursion) AS b
  FROM perf
)
