WITH dated AS (
    SELECT *, {{share_factors}} AS steps FROM {{young_firm_share}}
), ahead AS (
    SELECT *, [s.factor FOR s IN steps IF s.year >= vintage AND metro_size <> 'SMALL'] AS factors
    FROM dated
), carried AS (
    SELECT cbsa_code, vintage, metro_size,
           if(factors = [], yf_emp_share,
              trunc(list_reduce([yf_emp_share] || factors, lambda a, b: a * b))) AS yf_emp_share
    FROM ahead
)
SELECT *, (yf_emp_share - avg(yf_emp_share) OVER ()) / nullif(stddev_samp(yf_emp_share) OVER (), 0)
    AS zscore
FROM carried
