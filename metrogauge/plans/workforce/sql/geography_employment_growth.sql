WITH firsts AS (
    SELECT geography, industry, year, arg_min(emp, row_id) AS emp
    FROM {{labelled_panel}}
    WHERE age = 0 AND education = 0 AND emp IS NOT NULL
    GROUP BY geography, industry, year, quarter
), years AS (
    SELECT geography, industry, year, count(*)::INT AS quarters, avg(emp) AS avg_emp,
           lag(year) OVER w AS previous_year, lag(avg(emp)) OVER w AS previous_emp
    FROM firsts
    GROUP BY geography, industry, year
    WINDOW w AS (PARTITION BY geography, industry ORDER BY year)
)
SELECT *, avg_emp - previous_emp AS change, change / nullif(previous_emp, 0) AS growth
FROM years
