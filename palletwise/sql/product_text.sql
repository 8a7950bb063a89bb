SELECT product_id, product_name || ', a ' || lower(category) || ' product by ' || coalesce(nullif(brand, ''), 'an unbranded') AS product_text
FROM products
