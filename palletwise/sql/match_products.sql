SELECT product, canon, c.product_id, rows FROM (
  SELECT product, count(*) AS rows,
         array_to_string(list_sort(list_filter(regexp_split_to_array(lower(product), '[^a-z0-9]+'), lambda x: x <> '')), ' ') AS canon
  FROM export_rows WHERE product IS NOT NULL GROUP BY product
) s LEFT JOIN (
  SELECT array_to_string(list_sort(list_filter(regexp_split_to_array(lower(product_name), '[^a-z0-9]+'), lambda x: x <> '')), ' ') AS k,
         min(product_id) AS product_id
  FROM products GROUP BY 1
) c ON c.k = s.canon
