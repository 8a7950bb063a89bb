-- needs: sales
SELECT channel, category, CAST(sum(margin) AS DECIMAL(38,2)) AS margin FROM sales GROUP BY 1, 2
ORDER BY margin DESC NULLS LAST, channel, category LIMIT 10
