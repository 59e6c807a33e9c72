SELECT year(date)::INTEGER AS year, count(*) AS listing_count, count(*) BETWEEN 6 AND 9 AS in_band
FROM listings
GROUP BY 1
ORDER BY 1 NULLS LAST
