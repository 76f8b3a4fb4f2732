-- The lines of real extracts, typed, and whether each is accepted.
WITH named AS (
    SELECT file_id, landed_at, line_no, fits,
           fields[list_position(header, 'geography')] AS geography,
           fields[list_position(header, 'geography_label.value')] AS geography_label,
           coalesce(fields[list_position(header, 'industry')], '00') AS industry,
           fields[list_position(header, 'year')] AS year,
           fields[list_position(header, 'quarter')] AS quarter,
           fields[list_position(header, 'firmage_label.value')] AS firmage_label,
           fields[list_position(header, 'education_label.value')] AS education_label,
           fields[list_position(header, 'Emp')] AS emp
    FROM {{landed_lines}}
    WHERE folder = 'extracts' AND file_name LIKE '%.csv'
      AND NOT regexp_matches(file_name, 'YF|^(QWI_USA|QWI_AllStates|USA)')
), typed AS (
    SELECT * REPLACE (
        if(regexp_full_match(year, '[0-9]{4}'), year, NULL)::INT AS year,
        if(regexp_full_match(quarter, '[1-4]'), quarter, NULL)::INT AS quarter,
        if(regexp_full_match(emp, '-?[0-9]{1,18}'), emp, NULL)::BIGINT AS emp)
    FROM named
)
SELECT * EXCLUDE (fits),
       fits AND geography IS NOT NULL AND year IS NOT NULL AND quarter IS NOT NULL AS accepted
FROM typed
