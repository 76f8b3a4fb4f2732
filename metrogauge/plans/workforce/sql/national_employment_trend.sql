WITH years AS (
    SELECT year, coalesce(sum(emp), 0)::BIGINT AS total_emp FROM national_panel GROUP BY year
)
SELECT *, coalesce((total_emp - lag(total_emp) OVER w) / nullif(lag(total_emp) OVER w, 0), 0)
    AS trend
FROM years
WINDOW w AS (ORDER BY year)
