SELECT row_id, metro_size, cbsa_code, geography, industry, year, quarter,
       ['_0_1_years', '_2_3_years', '_4_5_years'][age] AS firmage,
       coalesce(['_less_high', '_high_school', '_associate', '_bachelors'][education],
                education_label) AS edu_level,
       coalesce(emp, 0) AS emp
FROM {{labelled_panel}}
JOIN {{metro_sizes}} USING (cbsa_code)
WHERE age IS DISTINCT FROM 0 AND education IS DISTINCT FROM 0
