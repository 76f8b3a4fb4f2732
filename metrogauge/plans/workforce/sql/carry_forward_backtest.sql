WITH complete AS (
    SELECT * FROM {{geography_year_indicators}} WHERE quarters = 4 AND young_share IS NOT NULL
), spans AS (
    SELECT b.geography, b.year AS base_year, t.year AS target_year,
           b.young_share AS base, t.young_share AS target,
           product(1 + coalesce(n.trend, 0)) AS factor
    FROM complete b
    JOIN complete t ON b.geography = t.geography AND b.year < t.year
    LEFT JOIN {{national_share_trend}} n ON n.year > b.year AND n.year <= t.year
    GROUP BY ALL
)
SELECT base_year, target_year, count(*) AS geographies,
       avg(abs(base * factor - target)) AS carried_mae,
       avg(base * factor - target) AS carried_bias,
       avg(abs(base - target)) AS unchanged_mae
FROM spans
GROUP BY ALL
