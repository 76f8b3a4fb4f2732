-- Young and all-ages jobs per quarter; all_emp is null where the quarter has no all-ages row.
SELECT year,
       sum(if(firmage_label = 'All Firm Ages', 0, coalesce(emp, 0))) AS young_emp,
       sum(coalesce(emp, 0)) FILTER (firmage_label = 'All Firm Ages') AS all_emp
FROM national_panel
WHERE firmage_label IN ('All Firm Ages', '0-1 Years', '2-3 Years', '4-5 Years')
GROUP BY year, quarter
