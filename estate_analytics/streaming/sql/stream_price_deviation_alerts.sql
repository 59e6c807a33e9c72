SELECT DISTINCT c.seq, c.deal_id, l.id AS object_id, l.cost AS asking_price,
       c.new_cost AS sale_price, c.new_cost / nullif(l.cost::FLOAT::DOUBLE, 0) AS ratio
FROM deal_changes c
JOIN listings l ON l.id = c.new_object_id
WHERE c.op IN ('INSERT', 'UPDATE') AND ratio NOT BETWEEN 0.8 AND 1.2
