WITH named AS (
    SELECT series_id, sum(len(items)) AS observations FROM {{answered_series}} GROUP BY series_id
), filled AS (
    SELECT series_id,
           count(DISTINCT month_start) AS months,
           count(DISTINCT year) FILTER (period_name = 'Annual') AS years
    FROM {{series_observations}}
    WHERE value IS NOT NULL AND year BETWEEN 2017 AND 2022
    GROUP BY series_id
)
SELECT series_id, measure,
       CASE WHEN observations IS NULL THEN 'absent' WHEN observations = 0 THEN 'empty'
            ELSE 'gaps' END AS problem,
       if(measure = 'wages', 6 - coalesce(years, 0), 72 - coalesce(months, 0))::INT
           AS missing_periods
FROM {{requested_series}}
LEFT JOIN named USING (series_id)
LEFT JOIN filled USING (series_id)
WHERE missing_periods > 0
