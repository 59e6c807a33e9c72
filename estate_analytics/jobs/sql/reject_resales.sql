SELECT DISTINCT seq, deal_id, new_object_id AS object_id,
       l.status IS TRUE AS rejected, l.status IS FALSE AS already_sold
FROM deal_changes
LEFT JOIN listings l ON l.id = new_object_id
WHERE op IN ('INSERT', 'UPDATE')
