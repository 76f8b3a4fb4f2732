SELECT vintage, metro_size,
       (row_number() OVER (peers ORDER BY yf_emp_share DESC, cbsa_code))::INT AS position,
       cbsa_code, yf_emp_share,
       (yf_emp_share - avg(yf_emp_share) OVER peers)
           / nullif(stddev_samp(yf_emp_share) OVER peers, 0) AS class_zscore
FROM {{young_firm_share}}
WHERE yf_emp_share IS NOT NULL
WINDOW peers AS (PARTITION BY vintage, metro_size)
QUALIFY position <= 10
