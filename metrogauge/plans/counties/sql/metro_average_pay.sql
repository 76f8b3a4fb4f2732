WITH county_years AS (
    SELECT county AS stcou, year, max(annual) FILTER (measure = 'employment') AS jobs,
           max(annual) FILTER (measure = 'wages') AS pay
    FROM {{county_annual_figures}}
    WHERE year <= 2022
    GROUP BY ALL
), metros AS (
    SELECT cbsa_code, year, count(*) AS counties, sum(pay * jobs) / sum(jobs) AS avg_pay
    FROM county_years
    JOIN {{metro_counties}} USING (stcou)
    WHERE jobs > 0 AND pay > 0
    GROUP BY ALL
)
SELECT m.*, m.avg_pay / e.avg_pay - 1 AS pay_growth
FROM metros m
LEFT JOIN metros e ON e.cbsa_code = m.cbsa_code AND e.year = m.year - 1
