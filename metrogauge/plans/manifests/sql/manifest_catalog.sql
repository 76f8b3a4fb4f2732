WITH manifests AS (
    SELECT *, document IS NOT NULL AS readable FROM {{parsed_manifests}}
), strangers AS (
    SELECT folder, file_name, count(*) AS unseen
    FROM (SELECT folder, file_name, unnest(geo_ids) AS geography FROM manifests)
    ANTI JOIN workforce_panel USING (geography)
    WHERE geography <> '00'
    GROUP BY ALL
)
SELECT folder, file_name, readable, len(geo_ids) AS geo_count,
       if(readable, coalesce(unseen, 0), NULL) AS unknown_geo_count,
       list_min(quarters) AS first_quarter, list_max(quarters) AS last_quarter,
       list_sort(firm_ages) AS firm_ages, list_sort(educations) AS educations
FROM manifests
LEFT JOIN strangers USING (folder, file_name)
