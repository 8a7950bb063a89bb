-- needs: flagged
SELECT source_file, sheet_row, order_date, date_style, parsed_date FROM flagged
