SELECT * EXCLUDE (measure)
FROM {{county_annual_columns}}
WHERE measure = 'wages'
