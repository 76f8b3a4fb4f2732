WITH years AS (
    SELECT year, avg(young_emp / nullif(all_emp, 0)) AS yf_emp_share,
           lag(yf_emp_share) OVER (ORDER BY year) AS lagged_emp_share
    FROM {{national_quarter_sums}}
    GROUP BY year
)
SELECT *, (yf_emp_share - lagged_emp_share) / nullif(lagged_emp_share, 0) AS yoy_growth
FROM years
