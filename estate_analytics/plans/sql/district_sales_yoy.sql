SELECT d.id AS district_id, d.name AS district,
       count(*) FILTER (year(s.date) = 2021) AS n_prev,
       count(*) FILTER (year(s.date) = 2022) AS n_cur,
       (sign(n_cur - n_prev) * ((200 * abs(n_cur - n_prev) + n_cur) // (2 * n_cur)))::BIGINT AS delta
FROM deals s
JOIN listings l ON l.id = s.object_id
JOIN lookups d ON d.id = l.district_id AND d.kind = 'district'
GROUP BY d.id, d.name
HAVING n_prev > 0 AND n_cur > 0
