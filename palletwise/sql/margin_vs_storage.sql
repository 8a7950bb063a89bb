-- needs: sales storage
SELECT coalesce(m.category, s.category) AS category,
       CAST(coalesce(m.margin, 0) AS DECIMAL(38,2)) AS margin,
       CAST(coalesce(s.cost, 0) AS DECIMAL(38,2)) AS storage_cost,
       CAST(coalesce(m.margin, 0) - coalesce(s.cost, 0) AS DECIMAL(38,2)) AS net
FROM (SELECT category, sum(margin) AS margin FROM sales GROUP BY 1) m
FULL JOIN (SELECT category, round(sum(daily_cost), 2) AS cost FROM storage GROUP BY 1) s ON m.category = s.category
