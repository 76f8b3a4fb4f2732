WITH delivery AS (
    SELECT cbsa_code, population, metro_size
    FROM {{population_file_load}}
    JOIN landed_files USING (file_id)
    WHERE population IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY cbsa_code ORDER BY landed_at DESC, file_id DESC, line_no DESC) = 1
)
SELECT cbsa_code, coalesce(d.population, s.population) AS population,
       coalesce(d.metro_size, s.metro_size) AS metro_size, s.metro_size AS previous_size,
       CASE WHEN s.cbsa_code IS NULL THEN 'inserted'
            WHEN d.cbsa_code IS NULL OR d.population = s.population THEN 'unchanged'
            ELSE 'updated' END AS action
FROM {{population_dimension}} s
FULL JOIN delivery d USING (cbsa_code)
