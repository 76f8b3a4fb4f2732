SELECT state, max(year) AS vintage
FROM (
    SELECT state, year
    FROM {{labelled_panel}}
    WHERE state IS NOT NULL AND quarter BETWEEN 1 AND 4
    GROUP BY state, year
    HAVING count(DISTINCT quarter) = 4
)
GROUP BY state
