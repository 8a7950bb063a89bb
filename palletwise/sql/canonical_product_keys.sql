SELECT product_id, product_name,
       array_to_string(list_sort(list_filter(regexp_split_to_array(lower(product_name), '[^a-z0-9]+'), lambda x: x <> '')), ' ') AS canon
FROM products
