-- needs: flagged
SELECT source_file, sheet_row, order_date AS order_date_raw, product AS product_raw, qty_cartons AS qty_raw, order_id,
       qty AS qty_cartons, matched_product_id AS product_id, parsed_date AS order_date,
       concat(CASE WHEN qty IS NULL THEN 'null_qty' ELSE '' END,
              CASE WHEN matched_product_id IS NULL THEN '|unmatched_product' ELSE '' END,
              CASE WHEN parsed_date IS NULL THEN '|bad_date' ELSE '' END) AS reject_reason
FROM flagged
WHERE qty IS NULL OR matched_product_id IS NULL OR parsed_date IS NULL
