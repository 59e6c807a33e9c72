SELECT floor, count(*) AS listing_count FROM listings GROUP BY ALL
