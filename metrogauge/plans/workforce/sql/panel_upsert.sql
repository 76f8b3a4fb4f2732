WITH delivery AS (
    SELECT struct_pack(geography, industry, year, quarter, firmage_label, education_label) AS cell,
           emp
    FROM {{extract_lines}}
    WHERE accepted
    QUALIFY row_number() OVER (
        PARTITION BY cell ORDER BY landed_at DESC, file_id DESC, line_no DESC) = 1
), stored AS (
    SELECT struct_pack(geography, industry, year, quarter, firmage_label, education_label) AS cell,
           emp
    FROM {{current_cells}}
)
SELECT unnest(coalesce(d.cell, s.cell)), if(d.cell IS NULL, s.emp, d.emp) AS emp,
       CASE WHEN s.cell IS NULL THEN 'inserted'
            WHEN d.cell IS NOT NULL AND d.emp IS DISTINCT FROM s.emp THEN 'updated'
            ELSE 'unchanged' END AS action
FROM stored s
FULL JOIN delivery d ON s.cell IS NOT DISTINCT FROM d.cell
