-- Young and all-ages jobs of every metro and year, over all rows of real extracts.
SELECT cbsa_code, year, metro_size,
       coalesce(sum(emp) FILTER (age > 0), 0)::BIGINT AS young_emp,
       coalesce(sum(emp) FILTER (age = 0), 0)::BIGINT AS all_emp,
       100 * young_emp / nullif(all_emp, 0) AS yf_emp_share
FROM {{labelled_panel}}
JOIN {{metro_sizes}} USING (cbsa_code)
WHERE from_extract AND age IS NOT NULL
GROUP BY cbsa_code, year, metro_size
