-- With two standardized features, the fit follows from the three correlations.
WITH ranks AS (
    SELECT cbsa_code, min(overall_rank) AS place
    FROM {{edition_ranks}}
    JOIN {{metro_names}} USING (metro_name)
    WHERE edition = 2021 AND overall_rank IS NOT NULL
    GROUP BY cbsa_code
), shares AS (
    SELECT right(geography, 5) AS cbsa_code, sum(young_share * avg_emp) / sum(avg_emp) AS young,
           sum(degree_share * avg_emp) / sum(avg_emp) AS degree
    FROM {{geography_year_indicators}}
    WHERE year = 2021 AND young_share IS NOT NULL AND degree_share IS NOT NULL
    GROUP BY ALL
), correlations AS (
    SELECT count(*) AS metros, corr(young, place) AS ry, corr(degree, place) AS rd,
           corr(young, degree) AS r,
           if(isfinite(ry + rd + r) AND abs(r) < 1 - 1e-10, 1 - r * r, NULL) AS determinant
    FROM ranks
    JOIN shares USING (cbsa_code)
), fit AS (
    SELECT *, (ry - r * rd) / determinant AS b_young, (rd - r * ry) / determinant AS b_degree
    FROM correlations
)
SELECT unnest(['young_share', 'degree_share']) AS feature,
       unnest([b_young, b_degree]) AS coefficient, b_young * ry + b_degree * rd AS r_squared, metros
FROM fit
