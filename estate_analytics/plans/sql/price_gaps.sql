SELECT s.id AS deal_id, l.address, l.cost AS asking_price, s.cost AS sale_price,
       l.cost - s.cost AS gap, r.s_name, r.f_name, r.t_name
FROM deals s
JOIN listings l ON l.id = s.object_id AND l.floor = 2
JOIN realtors r ON r.id = s.realtor_id
