SELECT source, id,
  CASE WHEN contains(t, ';') THEN 'multiple_statements'
       WHEN NOT starts_with(lower(t), 'select') THEN 'not_select'
       WHEN regexp_matches(lower(s), '\b(insert|update|delete|drop|alter|grant|truncate)\b') THEN 'forbidden_keyword'
       ELSE 'accepted' END AS verdict
FROM (
  SELECT source, id, s,
         regexp_replace(regexp_replace(s, '^[\s\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ';+$', '') AS t
  FROM (
    SELECT 'eval_runs' AS source, run_id AS id, generated_sql AS s FROM eval_runs WHERE generated_sql IS NOT NULL
    UNION ALL SELECT 'query_audit', id, generated_sql FROM query_audit WHERE generated_sql IS NOT NULL
  )
)
