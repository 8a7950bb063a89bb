SELECT p.product_id, p.product_name, p.category, p.brand, s.supplier_name, s.country
FROM products p JOIN suppliers s ON s.supplier_id = p.supplier_id ORDER BY p.product_name, p.product_id
