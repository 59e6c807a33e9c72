SELECT l.id, l.status, count(s.id) AS deal_count,
       CASE WHEN l.status THEN 'sold_but_on_offer' WHEN NOT l.status THEN 'sold_without_a_deal'
            ELSE 'no_status' END AS conflict
FROM listings l
LEFT JOIN deals s ON s.object_id = l.id
GROUP BY l.id, l.status
HAVING l.status IS DISTINCT FROM (deal_count = 0)
