-- The panel with the facts about each row that the other statements test.
SELECT *,
       right(geography, 5) AS cbsa_code,
       CASE WHEN length(geography) = 7 THEN left(geography, 2) END AS state,
       list_position(['All Firm Ages', '0-1 Years', '2-3 Years', '4-5 Years'], firmage_label) - 1
           AS age,
       list_position(['All Education Categories', 'Less than high school',
                      'High school or equivalent, no college', 'Some college or Associate degree',
                      'Bachelor''s degree or advanced degree'], education_label) - 1 AS education,
       file_name LIKE '%.csv' AND NOT regexp_matches(file_name, 'YF|^(QWI_USA|QWI_AllStates|USA)')
           AS from_extract
FROM workforce_panel
