-- needs: sales
SELECT CAST(coalesce(sum(revenue) FILTER (WHERE channel = 'Wholesale'), 0) AS DECIMAL(38,2)) AS wholesale_revenue,
       CAST(coalesce(sum(margin) FILTER (WHERE region = 'South'), 0) AS DECIMAL(38,2)) AS south_margin
FROM sales
