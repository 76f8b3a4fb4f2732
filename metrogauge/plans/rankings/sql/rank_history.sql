WITH entries AS (
    SELECT edition, [metro_name] AS name, overall_rank FROM {{edition_ranks}}
)
SELECT name[1] AS metro_name, rank_2019, rank_2020, rank_2021
FROM (SELECT name, overall_rank AS rank_2019 FROM entries WHERE edition = 2019)
FULL JOIN (SELECT name, overall_rank AS rank_2020 FROM entries WHERE edition = 2020) USING (name)
FULL JOIN (SELECT name, overall_rank AS rank_2021 FROM entries WHERE edition = 2021) USING (name)
