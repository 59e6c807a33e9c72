SELECT s.realtor_id, r.s_name, r.f_name, r.t_name, sum(s.cost) AS total
FROM deals s
JOIN realtors r ON r.id = s.realtor_id
JOIN listings l ON l.id = s.object_id
JOIN lookups t ON t.id = l.type_id AND t.kind = 'type' AND t.name = 'Апартаменты'
WHERE s.date > DATE '2010-09-20' AND s.date < DATE '2018-09-20'
GROUP BY ALL
