SELECT state, vintage, max(vintage) OVER () - vintage AS years_behind,
       count(DISTINCT geography) AS geographies,
       array_to_string(max([year, quarter]), '.') AS latest_quarter
FROM {{labelled_panel}}
JOIN {{latest_complete_year}} USING (state)
GROUP BY state, vintage
