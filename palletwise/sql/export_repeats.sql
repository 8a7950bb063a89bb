SELECT source_file, sheet_row, count(*) AS copies FROM export_rows GROUP BY 1, 2 HAVING count(*) > 1
