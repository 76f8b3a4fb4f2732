-- Each cell's latest release.
SELECT *
FROM {{labelled_panel}}
QUALIFY row_number() OVER (
    PARTITION BY geography, industry, year, quarter, firmage_label, education_label
    ORDER BY released_at DESC, row_id DESC) = 1
