WITH workforce AS (
    SELECT cbsa_code, avg(yf_emp_share) AS share, avg(yf_k_int) AS intensity
    FROM {{workforce_refresh}}
    GROUP BY cbsa_code
), indicators AS (
    SELECT *
    FROM workforce
    FULL JOIN (SELECT cbsa_code, growth AS jobs FROM {{metro_employment_growth}} WHERE year = 2022)
        USING (cbsa_code)
    FULL JOIN (SELECT cbsa_code, pay_growth AS pay FROM {{metro_average_pay}} WHERE year = 2022)
        USING (cbsa_code)
    FULL JOIN (SELECT cbsa_code, growth_1y AS gdp FROM {{metro_gdp_growth}}) USING (cbsa_code)
), standardized AS (
    SELECT cbsa_code,
           (share - avg(share) OVER ()) / nullif(stddev_samp(share) OVER (), 0) AS share_z,
           (intensity - avg(intensity) OVER ()) / nullif(stddev_samp(intensity) OVER (), 0)
               AS intensity_z,
           (jobs - avg(jobs) OVER ()) / nullif(stddev_samp(jobs) OVER (), 0) AS jobs_z,
           (pay - avg(pay) OVER ()) / nullif(stddev_samp(pay) OVER (), 0) AS pay_z,
           (gdp - avg(gdp) OVER ()) / nullif(stddev_samp(gdp) OVER (), 0) AS gdp_z
    FROM indicators
), scored AS (
    SELECT *, (share_z + intensity_z + jobs_z + pay_z + gdp_z) / 5 AS score
    FROM standardized
    WHERE coalesce(share_z, intensity_z, jobs_z, pay_z, gdp_z) IS NOT NULL
)
SELECT *, if(score IS NULL, NULL, rank() OVER (ORDER BY round(score, 6) DESC NULLS LAST))
    AS overall_rank
FROM scored
