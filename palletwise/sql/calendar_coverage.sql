-- needs: clean
SELECT min(order_date) AS first_day, max(order_date) AS last_day, count(DISTINCT order_date) AS order_days,
       CAST(date_diff('day', min(order_date), max(order_date)) + 1 - count(DISTINCT order_date) AS BIGINT) AS missing_days
FROM clean
