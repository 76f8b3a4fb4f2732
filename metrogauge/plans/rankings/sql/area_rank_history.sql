SELECT cbsa_code,
       min(overall_rank) FILTER (edition = 2019) AS rank_2019,
       min(overall_rank) FILTER (edition = 2020) AS rank_2020,
       min(overall_rank) FILTER (edition = 2021) AS rank_2021,
       count(DISTINCT metro_name) AS spellings, min(score) AS lowest_score
FROM {{linked_entries}}
GROUP BY cbsa_code
