SELECT a.* EXCLUDE (measure, annual_2023), '2023-December' AS latest_period,
       if(v.series_id IS NULL, 0, v.value) AS latest_value
FROM {{county_annual_columns}} a
LEFT JOIN {{first_county_values}} v
  ON v.series_id = a.series_id AND v.period_label = '2023-December'
WHERE measure = 'employment'
