-- The numeric monthly employment figures.
SELECT series_id, year, month_start, value AS jobs
FROM {{first_county_values}}
WHERE series_id LIKE 'ENU%10010' AND month_start IS NOT NULL AND value IS NOT NULL
