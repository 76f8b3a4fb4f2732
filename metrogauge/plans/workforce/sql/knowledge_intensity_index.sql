WITH dated AS (
    SELECT *, {{intensity_factors}} AS steps FROM {{knowledge_intensity}}
), ahead AS (
    SELECT *, [s.factor FOR s IN steps IF s.year >= vintage AND metro_size <> 'SMALL'] AS factors
    FROM dated
), carried AS (
    SELECT cbsa_code, vintage, metro_size,
           if(factors = [], yf_k_int, trunc(list_reduce([yf_k_int] || factors, lambda a, b: a * b)))
               AS yf_k_int
    FROM ahead
)
SELECT *, (yf_k_int - avg(yf_k_int) OVER ()) / nullif(stddev_samp(yf_k_int) OVER (), 0) AS zscore
FROM carried
