SELECT canon, count(*) AS products, list_sort(list(product_id)) AS product_ids FROM (
  SELECT product_id, array_to_string(list_sort(list_filter(regexp_split_to_array(lower(product_name), '[^a-z0-9]+'), lambda x: x <> '')), ' ') AS canon
  FROM products
) GROUP BY canon HAVING count(*) > 1
