SELECT model, month, asked, failed, CAST(CAST((2000 * failed + asked) // (2 * asked) AS DECIMAL(18,1)) * 0.1 AS DECIMAL(4,1)) AS failure_pct
FROM (
  SELECT model, CAST(date_trunc('month', timezone('UTC', asked_at)) AS DATE) AS month, count(*) AS asked, count(error) AS failed
  FROM query_audit GROUP BY 1, 2
)
