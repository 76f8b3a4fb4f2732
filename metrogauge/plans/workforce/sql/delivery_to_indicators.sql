WITH merged AS MATERIALIZED (
    SELECT * FROM {{panel_upsert}} WHERE length(geography) = 7
), delivered AS (
    SELECT cbsa_code, arg_max(lsad, (landed_at, file_id, line_no)) AS lsad
    FROM {{population_file_load}} JOIN landed_files USING (file_id)
    WHERE population IS NOT NULL
    GROUP BY cbsa_code
), merged_metros AS MATERIALIZED (
    SELECT cbsa_code AS cbsa, 'Metropolitan Statistical Area' AS lsad, population AS popestimate2022
    FROM {{population_upsert}} LEFT JOIN delivered USING (cbsa_code)
    WHERE coalesce(delivered.lsad LIKE 'Metro%',
                   cbsa_code IN (SELECT cbsa_code FROM {{metro_sizes}}))
), scores AS (
    -- The merged tables take the place of the inputs in the two statements that are included.
    WITH workforce_panel AS (SELECT *, 'merged.csv' AS file_name FROM merged),
         area_population AS (SELECT * FROM merged_metros)
    SELECT cbsa_code, vintage, metro_size, yf_emp_share, s.zscore AS share_z, yf_k_int,
           k.zscore AS intensity_z
    FROM {{young_firm_share_index}} s
    FULL JOIN {{knowledge_intensity_index}} k USING (cbsa_code, vintage, metro_size)
), changes AS (
    SELECT right(geography, 5) AS cbsa_code, year AS vintage,
           count(*) FILTER (action <> 'unchanged') AS changed_cells
    FROM merged
    GROUP BY ALL
)
SELECT * FROM scores JOIN changes USING (cbsa_code, vintage)
