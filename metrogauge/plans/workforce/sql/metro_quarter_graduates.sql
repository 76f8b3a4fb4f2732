-- Each metro's quarterly graduate share, over all firm ages and over the young ones alone.
SELECT cbsa_code, year AS vintage, metro_size,
       coalesce(sum(emp) FILTER (education = 4), 0) / nullif(sum(emp), 0) AS ratio,
       coalesce(sum(emp) FILTER (education = 4 AND age > 0), 0)
           / nullif(sum(emp) FILTER (age > 0), 0) AS young_ratio,
       bool_or(age > 0) AS has_young
FROM {{labelled_panel}}
JOIN {{metro_sizes}} USING (cbsa_code)
WHERE from_extract AND age IS NOT NULL AND education > 0
GROUP BY cbsa_code, year, metro_size, quarter
