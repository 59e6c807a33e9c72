SELECT DISTINCT r.s_name, r.f_name, r.t_name
FROM deals s
JOIN listings l ON l.id = s.object_id AND l.rooms = 2
JOIN realtors r ON r.id = s.realtor_id
