SELECT id,
       coalesce(length(passport) = 11 AND passport[5] = ' ', true) AS passport_ok,
       regexp_full_match(concat_ws(' ', s_name, f_name, t_name), '[А-ЯЁ][а-яё]+( [А-ЯЁ][а-яё]+){2}') AS name_ok,
       passport_ok AND name_ok AS accepted,
       format('+{} ({}) {} {} {} ', c[1:1], c[2:4], c[5:7], c[8:9], c[10:11]) AS phone
FROM (SELECT *, coalesce(contacts, '') AS c FROM realtors)
