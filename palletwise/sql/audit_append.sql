SELECT (SELECT max(id) FROM query_audit) + row_number() OVER (ORDER BY run_id) AS id,
       ran_at AS asked_at, question,
       CASE WHEN error IS NULL THEN generated_sql END AS generated_sql,
       error, model,
       CASE WHEN error IS NULL THEN '{"kind":"sql"}' END AS details
FROM eval_runs
