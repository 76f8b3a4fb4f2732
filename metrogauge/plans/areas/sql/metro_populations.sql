-- Each metro once, with its greatest estimate.
SELECT cbsa AS cbsa_code, max(popestimate2022) AS population,
       CASE WHEN population < 500000 THEN 'SMALL' WHEN population < 1000000 THEN 'MEDIUM'
            ELSE 'LARGE' END AS metro_size
FROM area_population
WHERE lsad = 'Metropolitan Statistical Area'
GROUP BY cbsa
