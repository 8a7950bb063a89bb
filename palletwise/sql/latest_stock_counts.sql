-- needs: latest_counts
SELECT warehouse_id, product_id, count_date, count_id, pallets_stored, counted_at FROM latest_counts
