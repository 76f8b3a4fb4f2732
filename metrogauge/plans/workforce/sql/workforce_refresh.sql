WITH quarters AS (
    SELECT cbsa_code, vintage, metro_size,
           coalesce(sum(emp) FILTER (age > 0), 0) AS young_emp,
           coalesce(sum(emp) FILTER (age = 0), 0) AS all_emp,
           coalesce(sum(emp) FILTER (education = 4), 0)
               / nullif(sum(emp) FILTER (education > 0), 0) AS graduates
    FROM {{current_cells}}
    JOIN {{latest_complete_year}} USING (state)
    JOIN {{metro_sizes}} USING (cbsa_code)
    WHERE year = vintage AND industry = '00' AND age IS NOT NULL AND education IS NOT NULL
    GROUP BY cbsa_code, vintage, metro_size, quarter
), observed AS (
    SELECT cbsa_code, vintage, metro_size,
           100 * sum(young_emp) / nullif(sum(all_emp), 0) AS share,
           100 * avg(graduates) AS intensity,
           {{share_factors}} AS share_steps,
           {{intensity_factors}} AS intensity_steps
    FROM quarters
    GROUP BY cbsa_code, vintage, metro_size
), ahead AS (
    SELECT *,
           [s.factor FOR s IN share_steps IF s.year >= vintage AND metro_size <> 'SMALL'] AS f,
           [s.factor FOR s IN intensity_steps IF s.year >= vintage AND metro_size <> 'SMALL'] AS g
    FROM observed
), carried AS (
    SELECT cbsa_code, vintage, metro_size,
           if(f = [], share, trunc(list_reduce([share] || f, lambda a, b: a * b))) AS x,
           if(g = [], intensity, trunc(list_reduce([intensity] || g, lambda a, b: a * b))) AS y
    FROM ahead
)
SELECT cbsa_code, vintage, metro_size,
       x AS yf_emp_share, (x - avg(x) OVER ()) / nullif(stddev_samp(x) OVER (), 0) AS share_z,
       y AS yf_k_int, (y - avg(y) OVER ()) / nullif(stddev_samp(y) OVER (), 0) AS intensity_z
FROM carried
