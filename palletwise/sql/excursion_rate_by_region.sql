-- needs: perf
SELECT region, route, n AS deliveries, x AS excursions,
       CAST(CAST((2000 * x + n) // (2 * n) AS DECIMAL(18,1)) * 0.1 AS DECIMAL(4,1)) AS excursion_pct
FROM (SELECT region, route, count(*) AS n, count(*) FILTER (WHERE temp_excursion) AS x FROM perf GROUP BY 1, 2)
