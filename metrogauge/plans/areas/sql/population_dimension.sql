SELECT cbsa AS cbsa_code, if(bool_or(lsad LIKE 'Metro%'), 'metro', 'micro') AS area_type,
       max(popestimate2022) AS population,
       CASE WHEN population < 500000 THEN 'SMALL' WHEN population < 1000000 THEN 'MEDIUM'
            ELSE 'LARGE' END AS metro_size
FROM area_population
WHERE lsad IN ('Metropolitan Statistical Area', 'Micropolitan Statistical Area')
  AND cbsa IS NOT NULL
GROUP BY cbsa
