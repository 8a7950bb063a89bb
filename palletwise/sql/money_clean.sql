-- needs: flagged
SELECT source_file, sheet_row, unit_price AS unit_price_raw, price AS unit_price, unit_cost AS unit_cost_raw, cost AS unit_cost FROM flagged
