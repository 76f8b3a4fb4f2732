-- Each metro's distinct size classes.
SELECT DISTINCT cbsa AS cbsa_code,
       CASE WHEN popestimate2022 < 500000 THEN 'SMALL' WHEN popestimate2022 < 1000000 THEN 'MEDIUM'
            ELSE 'LARGE' END AS metro_size
FROM area_population
WHERE lsad = 'Metropolitan Statistical Area'
