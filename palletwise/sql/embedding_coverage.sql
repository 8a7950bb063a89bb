SELECT 'products' AS table_name, count(*) AS rows, count(embedding) AS with_vector,
       count(*) FILTER (WHERE embedding IS NOT NULL AND len(embedding) <> 384) AS wrong_width FROM products
UNION ALL
SELECT 'search_requests', count(*), count(embedding), count(*) FILTER (WHERE embedding IS NOT NULL AND len(embedding) <> 384) FROM search_requests
