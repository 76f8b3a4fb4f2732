SELECT geography, industry, year, quarter, firmage_label,
       coalesce(sum(emp) FILTER (education = 1), 0)::BIGINT AS emp_less_than_hs,
       coalesce(sum(emp) FILTER (education = 2), 0)::BIGINT AS emp_hs,
       coalesce(sum(emp) FILTER (education = 3), 0)::BIGINT AS emp_associates,
       coalesce(sum(emp) FILTER (education = 4), 0)::BIGINT AS emp_bachelor,
       coalesce(sum(emp), 0)::BIGINT AS emp_levels,
       100 * emp_bachelor / nullif(emp_levels, 0) AS bachelor_pct
FROM {{labelled_panel}}
WHERE firmage_label IS NOT NULL AND education > 0
GROUP BY geography, industry, year, quarter, firmage_label
