-- needs: flagged
SELECT reject_reason, count(*) AS rows FROM (
  SELECT concat(CASE WHEN qty IS NULL THEN 'null_qty' ELSE '' END,
                CASE WHEN matched_product_id IS NULL THEN '|unmatched_product' ELSE '' END,
                CASE WHEN parsed_date IS NULL THEN '|bad_date' ELSE '' END) AS reject_reason
  FROM flagged
) WHERE reject_reason <> '' GROUP BY 1 ORDER BY rows DESC, reject_reason
