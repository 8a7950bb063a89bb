SELECT product_id, product_name, category FROM products WHERE contains(lower(product_name), 'mango')
