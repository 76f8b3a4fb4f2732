WITH named AS (
    SELECT file_id, line_no,
           fields[list_position(header, 'CBSA')] AS cbsa_code,
           fields[list_position(header, 'NAME')] AS name,
           fields[list_position(header, 'LSAD')] AS lsad,
           fields[list_position(header, 'POPESTIMATE2022')] AS people
    FROM {{landed_lines}}
    WHERE folder = 'population' AND fits
)
SELECT * EXCLUDE (people),
       if(regexp_full_match(people, '[0-9]{1,18}'), people, NULL)::BIGINT AS population,
       CASE WHEN population < 500000 THEN 'SMALL' WHEN population < 1000000 THEN 'MEDIUM'
            ELSE 'LARGE' END AS metro_size
FROM named
WHERE cbsa_code IS NOT NULL
  AND lsad IN ('Metropolitan Statistical Area', 'Micropolitan Statistical Area')
