WITH carried AS (
    SELECT cbsa_code, vintage, metro_size, s.yf_emp_share AS observed_share,
           s.yf_emp_share * product(1 + coalesce(t.trend, 0)) AS carried_share,
           coalesce(max(t.year), vintage) AS carried_to
    FROM {{young_firm_share}} s
    LEFT JOIN {{national_share_trend}} t ON t.year > s.vintage
    GROUP BY cbsa_code, vintage, metro_size, s.yf_emp_share
)
SELECT *,
       (carried_share - avg(carried_share) OVER ()) / nullif(stddev_samp(carried_share) OVER (), 0)
           AS zscore
FROM carried
