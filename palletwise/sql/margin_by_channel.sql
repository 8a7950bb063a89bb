-- needs: sales
SELECT channel, CAST(sum(margin) AS DECIMAL(38,2)) AS margin FROM sales GROUP BY 1 ORDER BY margin DESC NULLS LAST, channel
