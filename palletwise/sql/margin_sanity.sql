-- needs: clean
SELECT CAST(m AS DECIMAL(23,2)) AS min_margin,
       CAST(CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DECIMAL(38,2)) * 0.01 AS DECIMAL(23,2)) AS mean_margin,
       nm AS null_money_lines
FROM (
  SELECT min((unit_price - unit_cost) * qty_cartons) AS m,
         CAST(sum((unit_price - unit_cost) * qty_cartons) * 100 AS HUGEINT) AS s,
         count((unit_price - unit_cost) * qty_cartons) AS n,
         count(*) FILTER (WHERE unit_price IS NULL OR unit_cost IS NULL) AS nm
  FROM clean
)
