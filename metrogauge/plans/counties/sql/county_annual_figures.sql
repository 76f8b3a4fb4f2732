-- Per requested series and year: the sum for wages, the sum of the months over 12 for employment.
SELECT series_id, measure, county, year,
       if(count(value) = count(*), sum(value), NULL) / if(measure = 'wages', 1, 12) AS annual
FROM {{first_county_values}}
JOIN {{requested_series}} USING (series_id)
WHERE year BETWEEN 2017 AND 2023 AND (measure = 'wages' OR month_start IS NOT NULL)
GROUP BY series_id, measure, county, year
