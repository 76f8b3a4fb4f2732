WITH listings AS (
    SELECT cbsa AS cbsa_code, name AS metro_name, popestimate2022 AS people
    FROM area_population
    WHERE lsad = 'Metropolitan Statistical Area'
    QUALIFY row_number() OVER (
        PARTITION BY cbsa ORDER BY popestimate2022 DESC NULLS LAST, name NULLS LAST) = 1
), surest AS (
    SELECT cbsa_code, edition, overall_rank AS published
    FROM {{linked_entries}}
    QUALIFY row_number() OVER (PARTITION BY cbsa_code, edition ORDER BY score DESC, published) = 1
), earlier AS (
    SELECT cbsa_code, min(published) FILTER (edition = 2019) AS rank_2019,
           min(published) FILTER (edition = 2020) AS rank_2020,
           min(published) FILTER (edition = 2021) AS rank_2021
    FROM surest
    GROUP BY cbsa_code
), listed AS (
    SELECT *, CASE WHEN people < 500000 THEN 'SMALL' WHEN people < 1000000 THEN 'MEDIUM'
                   ELSE 'LARGE' END AS metro_size,
           overall_rank IS NOT NULL AND rank_2021 IS NOT NULL AS in_both
    FROM {{metro_scorecard}}
    LEFT JOIN listings USING (cbsa_code)
    LEFT JOIN earlier USING (cbsa_code)
)
SELECT cbsa_code, metro_name, metro_size, score, overall_rank,
       if(overall_rank IS NULL, NULL,
          rank() OVER (PARTITION BY metro_size ORDER BY overall_rank NULLS LAST)) AS size_rank,
       rank_2019, rank_2020, rank_2021,
       if(in_both, rank() OVER (PARTITION BY in_both ORDER BY rank_2021)
                 - rank() OVER (PARTITION BY in_both ORDER BY overall_rank), NULL) AS gain
FROM listed
