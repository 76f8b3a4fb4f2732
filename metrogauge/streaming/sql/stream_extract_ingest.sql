SELECT file_id, file_name,
       if(file_name LIKE '%.csv'
              AND NOT regexp_matches(file_name, 'YF|^(QWI_USA|QWI_AllStates|USA)'),
          'loaded', 'skipped') AS status,
       count(*) FILTER (accepted) AS accepted_lines,
       count(*) FILTER (NOT accepted) AS rejected_lines,
       coalesce(sum(emp) FILTER (accepted), 0)::BIGINT AS total_emp
FROM landed_files
LEFT JOIN {{extract_lines}} USING (file_id)
WHERE folder = 'extracts'
GROUP BY file_id, file_name
