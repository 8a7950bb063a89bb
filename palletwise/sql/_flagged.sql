-- needs:
SELECT e.*,
  CASE WHEN regexp_full_match(e.order_date, '\d{4}-\d{2}-\d{2}') THEN 'iso'
       WHEN regexp_full_match(e.order_date, '\d{2}/\d{2}/\d{4}') THEN 'slash'
       ELSE 'long' END AS date_style,
  CAST(CASE WHEN regexp_full_match(e.order_date, '\d{4}-\d{2}-\d{2}') THEN try_strptime(e.order_date, '%Y-%m-%d')
       WHEN regexp_full_match(e.order_date, '\d{2}/\d{2}/\d{4}') THEN try_strptime(e.order_date, '%d/%m/%Y')
       WHEN regexp_full_match(e.order_date, '[A-Za-z]+ \d{1,2}, \d{4}') THEN try_strptime(e.order_date, '%B %d, %Y')
       END AS DATE) AS parsed_date,
  CASE WHEN isfinite(TRY_CAST(e.qty_cartons AS DOUBLE)) THEN CAST(trunc(TRY_CAST(e.qty_cartons AS DOUBLE)) AS INTEGER) END AS qty,
  TRY_CAST(round(TRY_CAST(regexp_replace(e.unit_price, '[^0-9.\-]', '', 'g') AS DECIMAL(38,10)), 2) AS DECIMAL(12,2)) AS price,
  TRY_CAST(round(TRY_CAST(regexp_replace(e.unit_cost, '[^0-9.\-]', '', 'g') AS DECIMAL(38,10)), 2) AS DECIMAL(12,2)) AS cost,
  c.product_id AS matched_product_id,
  CAST(e.customer_id AS BIGINT) AS cust_id,
  CAST(e.order_id AS BIGINT) AS ord_id
FROM export_rows e
LEFT JOIN (
  SELECT array_to_string(list_sort(list_filter(regexp_split_to_array(lower(product_name), '[^a-z0-9]+'), lambda x: x <> '')), ' ') AS canon,
         min(product_id) AS product_id
  FROM products GROUP BY 1
) c ON c.canon = array_to_string(list_sort(list_filter(regexp_split_to_array(lower(e.product), '[^a-z0-9]+'), lambda x: x <> '')), ' ')
