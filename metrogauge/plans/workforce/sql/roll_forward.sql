WITH firsts AS (
    SELECT *
    FROM workforce_panel
    QUALIFY row_number() OVER (
        PARTITION BY geography_label, industry, quarter, firmage_label, education_label, year
        ORDER BY row_id) = 1
), priors AS (
    SELECT p.row_id, p.geography_label, p.year, p.emp, f.year AS prior_year, f.emp AS base
    FROM workforce_panel p
    ASOF LEFT JOIN firsts f
      ON p.geography_label = f.geography_label AND p.industry = f.industry
     AND p.quarter = f.quarter AND p.firmage_label = f.firmage_label
     AND p.education_label = f.education_label AND p.year > f.year
), rates AS (
    SELECT geography_label AS label, right(heading, 4)::INT AS rate_year, pct
    FROM (UNPIVOT area_trends ON COLUMNS('pct_.*') INTO NAME heading VALUE pct)
    WHERE NOT isnan(pct)
)
SELECT row_id, geography_label, year, emp, prior_year,
       if(prior_year IS NULL OR (SELECT max(year) FROM workforce_panel) > 2023,
          emp, base * product(1 + coalesce(pct, 0) / 100)) AS rolled_emp
FROM priors
LEFT JOIN rates ON label = geography_label AND rate_year > prior_year AND rate_year <= year
GROUP BY row_id, geography_label, year, emp, prior_year, base
