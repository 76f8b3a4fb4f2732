SELECT * EXCLUDE (landed_at, accepted)
FROM {{extract_lines}}
WHERE accepted
