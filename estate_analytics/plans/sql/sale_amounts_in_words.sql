WITH numerals AS (
  SELECT n, concat(
    ['сто', 'двести', 'триста', 'четыреста', 'пятьсот', 'шестьсот', 'семьсот', 'восемьсот',
     'девятьсот'][nullif(n // 100, 0)] || ' ',
    [NULL, 'двадцать', 'тридцать', 'сорок', 'пятьдесят', 'шестьдесят', 'семьдесят', 'восемьдесят',
     'девяносто'][nullif(n % 100 // 10, 0)] || ' ',
    ['один', 'два', 'три', 'четыре', 'пять', 'шесть', 'семь', 'восемь', 'девять', 'десять',
     'одиннадцать', 'двенадцать', 'тринадцать', 'четырнадцать', 'пятнадцать', 'шестнадцать',
     'семнадцать', 'восемнадцать', 'девятнадцать'][nullif(if(n % 100 < 20, n % 100, n % 10), 0)] || ' '
  ) AS spelled,
  CASE WHEN n % 10 = 1 THEN 1 WHEN n % 10 BETWEEN 2 AND 4 THEN 2 ELSE 3 END AS digit_form,
  if(n % 100 BETWEEN 11 AND 19, 3, digit_form) AS form
  FROM range(1000) counted(n)
), groups AS (
  SELECT n, spelled,
         spelled || ['рубль', 'рубля', 'рублей'][form] AS roubles,
         if(n = 0, '', regexp_replace(regexp_replace(spelled, 'один $', 'одна '), 'два $', 'две ')
                       || ['тысяча ', 'тысячи ', 'тысяч '][form]) AS thousands,
         if(n = 0, '', spelled || ['миллион ', 'миллиона ', 'миллионов '][form]) AS millions,
         if(n = 0, '', spelled || ['миллиард ', 'миллиарда ', 'миллиардов '][form]) AS billions,
         if(n = 0, '', spelled || ['тысяча ', 'тысячи ', 'тысяч '][digit_form]) AS old_thousands,
         spelled || [' миллион ', ' миллион а ', ' миллион ов '][form] AS old_millions
  FROM numerals
), amounts AS (
  SELECT id, if(round_even(cost, 0) BETWEEN 0 AND 2147483647, round_even(cost, 0), NULL)::BIGINT AS amount
  FROM deals
)
SELECT id, if(amount = 0, 'ноль ', b.billions || m.millions || t.thousands) || u.roubles AS words,
       if(amount >= 1000000, b.old_thousands || m.old_millions, '') || t.old_thousands || u.roubles
         AS source_words
FROM amounts
LEFT JOIN groups b ON b.n = amount // 1000000000
LEFT JOIN groups m ON m.n = amount // 1000000 % 1000
LEFT JOIN groups t ON t.n = amount // 1000 % 1000
LEFT JOIN groups u ON u.n = amount % 1000
