SELECT id, object_id, rate,
       CASE WHEN rate NOT BETWEEN 0 AND 5 THEN 'out_of_range'
            WHEN object_id IS NOT NULL AND object_id NOT IN (SELECT id FROM listings)
              OR parameter_id IS NOT NULL
                 AND parameter_id NOT IN (SELECT id FROM lookups WHERE kind = 'criterion')
              THEN 'unknown_reference'
            ELSE 'accepted' END AS verdict
FROM ratings
