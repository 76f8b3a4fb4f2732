SELECT 'metro_gdp_report' AS report, 1 AS position, 'ok' AS status, count(*) AS row_count
FROM {{metro_gdp_report}}
UNION ALL
SELECT 'county_employment_report', 2, 'ok', count(*) FROM {{employment_annual_and_latest}}
UNION ALL
SELECT 'county_wage_report', 3, 'ok', count(*) FROM {{county_wage_report}}
UNION ALL
SELECT 'young_firm_share_index', 4, 'ok', count(*) FROM {{young_firm_share_index}}
UNION ALL
SELECT 'knowledge_intensity_index', 5, 'ok', count(*) FROM {{knowledge_intensity_index}}
