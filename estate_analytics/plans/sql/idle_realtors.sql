SELECT id, s_name, f_name, t_name
FROM realtors
WHERE id NOT IN (SELECT realtor_id FROM deals WHERE year(date) = 2023)
