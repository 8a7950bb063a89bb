-- needs: storage
SELECT warehouse_id, year, month, count(*) AS rows, CAST(round(sum(daily_cost), 2) AS DECIMAL(38,2)) AS storage_cost
FROM storage GROUP BY 1, 2, 3
