-- needs:
SELECT DISTINCT * FROM deliveries
