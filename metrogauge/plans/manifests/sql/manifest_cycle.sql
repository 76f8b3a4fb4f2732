-- In the included statements, each state of the store takes the place of extract_manifests.
WITH offered AS MATERIALIZED (
    SELECT file_name, folder, body FROM extract_manifests WHERE folder = 'stored'
    UNION ALL
    SELECT file_name, if(file_name = 'USA_DATA.qwi', 'national', 'incoming'), body
    FROM {{build_manifests}}
), merged AS MATERIALIZED (
    WITH extract_manifests AS (SELECT * FROM offered)
    SELECT * FROM {{manifest_sync}}
    WHERE file_name NOT IN (SELECT file_name FROM offered WHERE folder = 'national')
    UNION ALL
    SELECT file_name, max(body) FILTER (folder = 'national'), if(count(*) > 1, 'replaced', 'added')
    FROM offered
    GROUP BY file_name
    HAVING bool_or(folder = 'national')
), in_use AS MATERIALIZED (
    WITH extract_manifests AS (SELECT file_name, body FROM merged)
    SELECT * FROM {{parsed_manifests}} WHERE document IS NOT NULL AND file_name LIKE '%.qwi'
), figures AS (
    SELECT false AS is_national, geography, industry, year, quarter, age, education, emp
    FROM {{labelled_panel}}
    UNION ALL
    FROM (WITH workforce_panel AS (SELECT *, '' AS file_name FROM national_panel)
          SELECT true, geography, '00', year, quarter, age, education, emp FROM {{labelled_panel}})
), totals AS (
    SELECT file_name, count(*) AS selected, sum(emp)::BIGINT AS jobs
    FROM (SELECT *, unnest(geo_ids) AS geography, starts_with(file_name, 'USA_DATA') AS is_national
          FROM in_use)
    JOIN figures USING (is_national, geography)
    WHERE list_contains(industries, industry) AND list_contains(quarters, year || '.' || quarter)
      AND list_contains(firm_ages, age::VARCHAR) AND list_contains(educations, 'E' || education)
    GROUP BY file_name
)
SELECT file_name, action, if(document IS NULL, NULL, coalesce(selected, 0)) AS extract_rows,
       if(document IS NULL, NULL, coalesce(jobs, 0)) AS total_emp
FROM merged LEFT JOIN in_use USING (file_name) LEFT JOIN totals USING (file_name)
