SELECT question, count(*) AS runs, count(*) FILTER (WHERE pass) AS passed,
       CAST(CAST((2000 * count(*) FILTER (WHERE pass) + count(*)) // (2 * count(*)) AS DECIMAL(18,1)) * 0.1 AS DECIMAL(4,1)) AS pass_rate
FROM (
  SELECT question, coalesce(error IS NULL AND abs(TRY_CAST(trim(got) AS DECIMAL(38,10)) - expected) <= 0.01, false) AS pass FROM eval_runs
) GROUP BY ROLLUP (question)
