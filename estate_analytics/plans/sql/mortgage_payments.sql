SELECT id,
       (cost - 200000) * (4 / 1200) * pow(1 + 4 / 1200, 12) / (pow(1 + 4 / 1200, 12) - 1) AS payment
FROM listings
