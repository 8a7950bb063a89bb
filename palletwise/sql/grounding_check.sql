SELECT DISTINCT f.answer_id, f.figure FROM (
  SELECT answer_id, regexp_replace(replace(unnest(regexp_extract_all(answer, '\d[\d,]*\.?\d*')), ',', ''), '\.$', '') AS figure
  FROM narrations
) f
WHERE NOT EXISTS (
  SELECT 1 FROM (SELECT answer_id, replace(unnest(cells), ',', '') AS v FROM narrations) c
  WHERE c.answer_id = f.answer_id AND c.v = f.figure
)
