SELECT realtor_id, count(*) AS deal_count, sum(cost::VARCHAR::DECIMAL(28, 2) * 0.05) AS bonus
FROM deals
WHERE object_id IS NOT NULL AND date IS NOT NULL AND cost IS NOT NULL
  AND realtor_id IN (SELECT id FROM realtors)
GROUP BY ALL
