SELECT id, asked_at, question, model, error IS NOT NULL AS failed,
       json_extract_string(details, '$.kind') AS kind,
       CAST(json_extract(details, '$.columns') AS VARCHAR[]) AS columns
FROM query_audit ORDER BY asked_at DESC, id DESC LIMIT 10
