-- Every manifest with its document, if that is a JSON object, and the sets that it selects.
WITH documents AS (
    SELECT *,
           CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS document
    FROM extract_manifests
)
SELECT *,
       list_distinct(document ->> '$.selected_areas.geo_ids[*]') AS geo_ids,
       list_distinct(document ->> '$.firm_attributes.selected_naics[*]') AS industries,
       list_distinct(document ->> '$.quarters[*]') AS quarters,
       list_distinct(document ->> '$.firm_attributes.firm_age[*]') AS firm_ages,
       list_distinct([if(code = 'EO', 'E0', code)
                      FOR code IN (document ->> '$.worker_attributes.attr2[*]')]) AS educations
FROM documents
