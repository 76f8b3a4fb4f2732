-- The distinct counties of every metro.
SELECT DISTINCT cbsa AS cbsa_code, stcou
FROM area_population
WHERE lsad = 'County or equivalent' AND stcou IS NOT NULL
  AND cbsa IN (SELECT cbsa FROM area_population WHERE lsad = 'Metropolitan Statistical Area')
