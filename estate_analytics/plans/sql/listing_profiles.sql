WITH rated AS (
  SELECT object_id, count(rate) AS n, avg(rate) AS mean_rate FROM ratings GROUP BY ALL
), laid_out AS (
  SELECT object_id, sum(square) AS room_area FROM listing_rooms GROUP BY ALL
), sold AS (
  SELECT object_id, count(*) AS n FROM deals GROUP BY ALL
), last_sale AS (
  SELECT * FROM deals WHERE date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY object_id ORDER BY date DESC, id DESC) = 1
)
SELECT l.id, d.name AS district, t.name AS type_name, m.name AS material,
       coalesce(rated.n, 0) AS rating_count, mean_rate, room_area,
       coalesce(sold.n, 0) AS deal_count,
       last_sale.date AS last_sale_date, last_sale.cost AS last_sale_price
FROM listings l
LEFT JOIN lookups d ON d.id = l.district_id AND d.kind = 'district'
LEFT JOIN lookups t ON t.id = l.type_id AND t.kind = 'type'
LEFT JOIN lookups m ON m.id = l.material_id AND m.kind = 'material'
LEFT JOIN rated ON rated.object_id = l.id
LEFT JOIN laid_out ON laid_out.object_id = l.id
LEFT JOIN sold ON sold.object_id = l.id
LEFT JOIN last_sale ON last_sale.object_id = l.id
