SELECT request_id, CAST(rank AS INTEGER) AS rank, product_id, product_name, distance FROM (
  SELECT request_id, product_id, product_name, distance,
         row_number() OVER (PARTITION BY request_id ORDER BY distance ASC NULLS LAST, product_id) AS rank
  FROM (
    SELECT r.request_id, p.product_id, p.product_name,
           CASE WHEN p.embedding IS NOT NULL AND len(p.embedding) = len(r.embedding)
                THEN 1 - list_cosine_similarity(CAST(r.embedding AS DOUBLE[]), CAST(p.embedding AS DOUBLE[])) END AS distance
    FROM search_requests r CROSS JOIN products p
    WHERE r.embedding IS NOT NULL
  )
) WHERE rank <= 5
