WITH months AS (
    SELECT * FROM {{county_monthly_jobs}}
)
SELECT m.series_id, m.month_start, m.jobs, (m.jobs - e.jobs) / nullif(e.jobs, 0) AS yoy_growth,
       if(count(*) OVER past_year = 12, avg(m.jobs) OVER past_year, NULL) AS trailing_avg
FROM months m
LEFT JOIN months e ON e.series_id = m.series_id AND e.month_start = m.month_start - INTERVAL 1 YEAR
WINDOW past_year AS (
    PARTITION BY m.series_id ORDER BY m.month_start RANGE INTERVAL 11 MONTHS PRECEDING)
