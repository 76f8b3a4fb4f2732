WITH yearly AS (
    SELECT series_id, year, avg(jobs) AS jobs
    FROM {{county_monthly_jobs}}
    WHERE year BETWEEN 2017 AND 2022
    GROUP BY ALL
)
SELECT cbsa_code, y.year, count(*) AS counties, sum(y.jobs) AS jobs,
       sum(y.jobs) FILTER (e.jobs IS NOT NULL) / nullif(sum(e.jobs), 0) - 1 AS growth
FROM {{metro_counties}}
JOIN yearly y ON y.series_id = 'ENU' || stcou || '10010'
LEFT JOIN yearly e ON e.series_id = y.series_id AND e.year = y.year - 1
GROUP BY cbsa_code, y.year
