SELECT response_id, position, geo_fips, geo_name,
       if(regexp_full_match(period, '[0-9]{4}'), period, NULL)::INT AS year, value_text,
       if(regexp_full_match(digits, '-?[0-9]+(\.[0-9]+)?'), digits, NULL)::DOUBLE AS gdp
FROM (SELECT *, trim(replace(value_text, ',', ''), ' ') AS digits FROM {{gdp_entries}})
