WITH newest AS (
    SELECT *
    FROM {{gdp_observations}}
    WHERE gdp > 0
    QUALIFY row_number() OVER (
        PARTITION BY geo_fips, year ORDER BY response_id DESC, position DESC) = 1
), areas AS (
    SELECT geo_fips AS cbsa_code, max(gdp) FILTER (year = 2022) AS gdp_2022,
           max(gdp) FILTER (year = 2021) AS gdp_2021, max(gdp) FILTER (year = 2017) AS gdp_2017
    FROM newest
    GROUP BY geo_fips
)
SELECT cbsa_code, gdp_2022, gdp_2022 / gdp_2021 - 1 AS growth_1y,
       pow(gdp_2022 / gdp_2017, 0.2) - 1 AS growth_5y_annual,
       if(population > 0, 1000 * gdp_2022 / population, NULL) AS gdp_per_head
FROM areas
JOIN {{metro_populations}} USING (cbsa_code)
WHERE gdp_2022 IS NOT NULL
