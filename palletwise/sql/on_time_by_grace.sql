-- needs: perf
SELECT g AS grace_hours, CAST(CAST((2000 * ok + n) // (2 * n) AS DECIMAL(18,1)) * 0.1 AS DECIMAL(4,1)) AS on_time_pct
FROM (
  SELECT CAST(g.g AS INTEGER) AS g, count(*) AS n, count(*) FILTER (WHERE delivered_at <= planned_eta + to_hours(g.g)) AS ok
  FROM perf, (VALUES (0), (1), (2), (4)) g(g)
  WHERE delivered_at IS NOT NULL AND planned_eta IS NOT NULL
  GROUP BY 1
)
