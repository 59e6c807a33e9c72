SELECT DISTINCT seq, object_id, cost / nullif(square, 0) AS new_price, ts AS date_changed
FROM listing_changes
WHERE op IN ('INSERT', 'UPDATE')
