WITH firsts AS (
    SELECT year, quarter, firmage_label, education_label, arg_min(emp, row_id) AS emp
    FROM national_panel
    WHERE emp IS NOT NULL
      AND firmage_label IN ('0-1 Years', '2-3 Years', '4-5 Years')
      AND education_label IN ('Less than high school', 'High school or equivalent, no college',
                              'Some college or Associate degree',
                              'Bachelor''s degree or advanced degree')
    GROUP BY ALL
), bands AS (
    SELECT year, sum(emp) FILTER (education_label LIKE 'Bachelor%') / nullif(sum(emp), 0) AS ratio
    FROM firsts
    GROUP BY year, quarter, firmage_label
), years AS (
    SELECT year, avg(ratio) AS knowledge_intensity_ratio,
           lag(avg(ratio)) OVER (ORDER BY year) AS lagged_intensity_ratio
    FROM bands
    GROUP BY year
)
SELECT *, (knowledge_intensity_ratio - lagged_intensity_ratio) / nullif(lagged_intensity_ratio, 0)
    AS trend
FROM years
