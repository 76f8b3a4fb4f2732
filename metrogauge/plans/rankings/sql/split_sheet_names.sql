-- The sheet with each name split at its last comma.
SELECT *,
       if(contains(metro_name, ','), regexp_extract(metro_name, '(?s)^(.*),', 1), metro_name)
           AS city,
       if(contains(metro_name, ','),
          regexp_replace(split_part(metro_name, ',', -1), '^[\s\pZ]+|[\s\pZ]+$', '', 'g'),
          NULL) AS state
FROM rank_sheet
