WITH flagged AS (
  SELECT *,
         coalesce(status AND district_id IN (
           SELECT id FROM lookups WHERE kind = 'district' AND name = 'Верескино'), false) AS updated
  FROM listings
)
SELECT * REPLACE (if(updated, cost * 1.2, cost) AS cost) FROM flagged
