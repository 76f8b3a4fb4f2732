WITH firsts AS (
    SELECT year, quarter, firmage_label = 'All Firm Ages' AS is_total, arg_min(emp, row_id) AS emp
    FROM national_panel
    WHERE emp IS NOT NULL
      AND firmage_label IN ('All Firm Ages', '0-1 Years', '2-3 Years', '4-5 Years')
    GROUP BY year, quarter, firmage_label
), quarters AS (
    SELECT year, sum(if(is_total, 0, emp)) / nullif(sum(if(is_total, emp, 0)), 0) AS ratio
    FROM firsts
    GROUP BY year, quarter
), years AS (
    SELECT year, avg(ratio) AS yf_emp_share,
           lag(avg(ratio)) OVER (ORDER BY year) AS lagged_emp_share
    FROM quarters
    GROUP BY year
)
SELECT *, (yf_emp_share - lagged_emp_share) / nullif(lagged_emp_share, 0) AS trend
FROM years
