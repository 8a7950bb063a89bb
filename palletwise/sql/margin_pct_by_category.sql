-- needs: sales
SELECT category, revenue, margin,
       CASE WHEN revenue <> 0 THEN CAST(CAST(sign(m) * ((2 * abs(m) + r) // (2 * r)) AS DECIMAL(18,1)) * 0.1 AS DECIMAL(6,1)) END AS margin_pct
FROM (
  SELECT category, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue, CAST(sum(margin) AS DECIMAL(38,2)) AS margin,
         CAST(sum(margin) * 1000 AS HUGEINT) AS m, abs(CAST(sum(revenue) AS HUGEINT)) * sign(CAST(sum(revenue) AS HUGEINT)) AS r
  FROM sales WHERE revenue IS NOT NULL AND margin IS NOT NULL GROUP BY 1
)
