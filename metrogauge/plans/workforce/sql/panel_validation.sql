WITH checked AS (
    SELECT row_id, file_name, [
        if(regexp_full_match(geography, '[0-9]{2}[0-9A-Z]{5}'), NULL, 'bad_geography'),
        if(quarter BETWEEN 1 AND 4, NULL, 'bad_quarter'),
        if(age IS NULL, 'unknown_firm_age', NULL),
        if(education IS NULL, 'unknown_education', NULL),
        if(emp < 0, 'negative_emp', NULL),
        if(row_id > min(row_id) OVER copies, 'repeat', NULL)] AS faults
    FROM {{labelled_panel}}
    WINDOW copies AS (
        PARTITION BY geography, industry, year, quarter, firmage_label, education_label, emp)
)
SELECT row_id, file_name, [fault FOR fault IN faults IF fault IS NOT NULL] AS reasons
FROM checked
WHERE list_count(faults) > 0
