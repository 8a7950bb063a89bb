-- needs: headers
SELECT 'accounting_import' AS source, count(*) AS orders FROM headers
