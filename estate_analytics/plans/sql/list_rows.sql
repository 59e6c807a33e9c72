SELECT id, cost, square, cost_per_m2, row_number() OVER (ORDER BY id DESC) AS row_no
FROM listings
ORDER BY row_no
