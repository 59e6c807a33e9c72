SELECT id, cost * 13 / 100 AS tax FROM listings
