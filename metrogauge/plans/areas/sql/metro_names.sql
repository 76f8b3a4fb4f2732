-- Each metro's names, cleaned as the names in rankings are.
SELECT DISTINCT cbsa AS cbsa_code, regexp_replace(name, '[\n -]', '', 'g') AS metro_name
FROM area_population
WHERE lsad = 'Metropolitan Statistical Area' AND cbsa IS NOT NULL AND name IS NOT NULL
