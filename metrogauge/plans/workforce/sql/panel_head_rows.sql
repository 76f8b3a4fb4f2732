SELECT (row_number() OVER (ORDER BY row_id))::INT AS position, * EXCLUDE (file_name, released_at)
FROM workforce_panel
QUALIFY position <= 10
