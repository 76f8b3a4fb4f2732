SELECT year, coalesce(c.state, 'ALL') AS state, coalesce(m.metro_size, 'ALL') AS metro_size,
       count(DISTINCT cbsa_code) AS metros,
       coalesce(sum(emp) FILTER (age > 0), 0)::BIGINT AS young_emp,
       coalesce(sum(emp) FILTER (age = 0), 0)::BIGINT AS all_emp,
       100 * young_emp / nullif(all_emp, 0) AS yf_emp_share
FROM {{current_cells}} c
JOIN {{metro_populations}} m USING (cbsa_code)
WHERE industry = '00' AND education = 0 AND age IS NOT NULL AND c.state IS NOT NULL
GROUP BY year, CUBE (c.state, m.metro_size)
