SELECT cbsa_code, year AS vintage, metro_size, yf_emp_share
FROM {{metro_age_sums}}
