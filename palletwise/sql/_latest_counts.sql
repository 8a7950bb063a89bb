-- needs:
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY warehouse_id, product_id, count_date ORDER BY counted_at DESC, count_id DESC) AS rn
  FROM stock_counts
) WHERE rn = 1
