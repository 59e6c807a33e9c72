SELECT id, 'USD' AS currency, cost / 80 AS amount FROM listings
UNION ALL
SELECT id, 'EUR', cost / 90 FROM listings
