WITH requests AS (
    SELECT unnest(geo_ids) AS geography, industries, quarters, firm_ages, educations
    FROM {{parsed_manifests}}
    WHERE folder = 'stored' AND file_name LIKE '%.qwi'
)
SELECT DISTINCT row_id, geography, geography_label, industry, year, quarter, firmage_label,
       education_label, emp
FROM {{labelled_panel}}
JOIN requests USING (geography)
WHERE list_contains(industries, industry) AND list_contains(quarters, year || '.' || quarter)
  AND list_contains(firm_ages, age::VARCHAR) AND list_contains(educations, 'E' || education)
