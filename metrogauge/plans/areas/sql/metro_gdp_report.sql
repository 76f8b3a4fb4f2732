WITH keyed AS (
    SELECT * FROM {{gdp_entries}}
    WHERE geo_fips IS NOT NULL AND geo_name IS NOT NULL AND period IS NOT NULL
), refused AS (
    SELECT response_id FROM keyed
    GROUP BY response_id, geo_fips, geo_name, period HAVING count(*) > 1
), newest AS (
    SELECT *
    FROM keyed
    ANTI JOIN refused USING (response_id)
    WHERE period IN ('2017', '2018', '2019', '2020', '2021', '2022')
    QUALIFY row_number() OVER (
        PARTITION BY geo_fips, geo_name, period ORDER BY response_id DESC) = 1
)
SELECT geo_fips, geo_name,
       max(value_text) FILTER (period = '2017') AS gdp_2017,
       max(value_text) FILTER (period = '2018') AS gdp_2018,
       max(value_text) FILTER (period = '2019') AS gdp_2019,
       max(value_text) FILTER (period = '2020') AS gdp_2020,
       max(value_text) FILTER (period = '2021') AS gdp_2021,
       max(value_text) FILTER (period = '2022') AS gdp_2022
FROM newest
GROUP BY ALL
