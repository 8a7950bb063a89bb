-- needs: sales perf
SELECT view_name, column_name, list_sort(list(value)) AS "values" FROM (
  SELECT DISTINCT 'sales_margin' AS view_name, 'category' AS column_name, category AS value FROM sales WHERE category IS NOT NULL
  UNION ALL SELECT DISTINCT 'sales_margin', 'channel', channel FROM sales WHERE channel IS NOT NULL
  UNION ALL SELECT DISTINCT 'delivery_performance', 'region', region FROM perf WHERE region IS NOT NULL
) GROUP BY view_name, column_name HAVING count(*) <= 20
