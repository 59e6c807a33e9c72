WITH sellers AS (
  SELECT concat(r.s_name, ' ', r.f_name, ' ', r.t_name) AS name, d.name AS district
  FROM deals s
  JOIN realtors r ON r.id = s.realtor_id
  JOIN listings l ON l.id = s.object_id
  JOIN lookups d ON d.id = l.district_id AND d.kind = 'district'
)
SELECT name FROM sellers WHERE district = 'Верескино'
EXCEPT
SELECT name FROM sellers WHERE district = 'Ольхомье'
