-- needs: flagged
SELECT count(*) AS rows_read,
       count(*) FILTER (WHERE date_style = 'iso') AS iso_dates,
       count(*) FILTER (WHERE date_style = 'slash') AS slash_dates,
       count(*) FILTER (WHERE date_style = 'long') AS long_dates,
       count(*) FILTER (WHERE parsed_date IS NULL) AS unparsed_dates,
       count(*) FILTER (WHERE matched_product_id IS NULL) AS unmatched_products,
       CAST(count(*) FILTER (WHERE matched_product_id IS NULL) AS DOUBLE) / count(*) AS unmatched_rate,
       count(*) FILTER (WHERE qty IS NULL OR matched_product_id IS NULL OR parsed_date IS NULL) AS rejected,
       count(*) FILTER (WHERE qty IS NOT NULL AND matched_product_id IS NOT NULL AND parsed_date IS NOT NULL) AS clean,
       count(DISTINCT ord_id) FILTER (WHERE qty IS NOT NULL AND matched_product_id IS NOT NULL AND parsed_date IS NOT NULL) AS orders
FROM flagged
