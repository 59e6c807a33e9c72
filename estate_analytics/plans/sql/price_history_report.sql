WITH changes AS (
  SELECT DISTINCT seq, op, ts, object_id, cost / nullif(square, 0) AS price
  FROM listing_changes
  WHERE op IN ('INSERT', 'UPDATE', 'DELETE')
), latest AS (
  SELECT * FROM changes QUALIFY seq = max(seq) OVER (PARTITION BY object_id)
)
SELECT h.seq, h.object_id, h.ts AS date_changed, h.price AS new_price,
       round((h.price - n.price)::VARCHAR::DECIMAL(38, 9), 2)::DOUBLE AS diff,
       round(((h.price - n.price) / nullif(n.price, 0) * 100)::VARCHAR::DECIMAL(38, 9), 2)::DOUBLE
         AS diff_percent,
       CASE sign(h.price - n.price)
         WHEN 1 THEN 'Увеличение цены' WHEN -1 THEN 'Уменьшение цены' ELSE 'Цена не изменилась'
       END AS label
FROM changes h
JOIN latest n USING (object_id)
WHERE h.op <> 'DELETE' AND n.op <> 'DELETE'
