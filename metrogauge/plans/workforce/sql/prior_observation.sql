WITH firsts AS (
    SELECT *
    FROM workforce_panel
    QUALIFY row_number() OVER (PARTITION BY geography_label, year ORDER BY row_id) = 1
)
SELECT p.row_id, p.year, f.row_id AS prior_row_id, f.year AS prior_year, f.emp AS prior_emp
FROM workforce_panel p
ASOF LEFT JOIN firsts f ON p.geography_label = f.geography_label AND p.year > f.year
