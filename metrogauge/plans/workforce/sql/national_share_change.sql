WITH quarters AS (
    SELECT year, young_emp, if(count(all_emp) OVER () = 0, 0, all_emp) AS divisor
    FROM {{national_quarter_sums}}
), years AS (
    SELECT year, avg(CASE WHEN divisor <> 0 THEN 100 * young_emp / divisor
                          WHEN divisor = 0 AND young_emp <> 0 THEN 0 END) AS yf_emp_share
    FROM quarters
    GROUP BY year
)
SELECT *, yf_emp_share - lag(yf_emp_share) OVER (ORDER BY year) AS change
FROM years
