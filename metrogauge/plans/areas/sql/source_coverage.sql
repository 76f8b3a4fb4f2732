WITH panel AS (
    SELECT right(geography, 5) AS cbsa_code, count(*) AS panel_rows, max(year) AS latest_panel_year
    FROM workforce_panel
    GROUP BY ALL
), figures AS (
    SELECT geo_fips AS cbsa_code, count(DISTINCT year) FILTER (gdp IS NOT NULL) AS gdp_years
    FROM {{gdp_observations}}
    WHERE geo_fips IS NOT NULL
    GROUP BY ALL
)
SELECT cbsa_code, area_type, coalesce(panel_rows, 0) AS panel_rows, latest_panel_year,
       coalesce(gdp_years, 0)::INT AS gdp_years
FROM {{population_dimension}}
FULL JOIN panel USING (cbsa_code)
FULL JOIN figures USING (cbsa_code)
