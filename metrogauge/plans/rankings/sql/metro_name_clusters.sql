WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([receiver_id, donor_id]) AS here, unnest([donor_id, receiver_id]) AS there
    FROM {{city_match_pairs}}
), reach AS (
    SELECT row_id, row_id AS here FROM rank_sheet
    UNION
    SELECT row_id, there FROM reach JOIN links USING (here)
), members AS (
    SELECT row_id, min(here) AS cluster_id FROM reach GROUP BY row_id
)
SELECT row_id, cluster_id, first_value(metro_name) OVER (whole ORDER BY row_id) AS cluster_name,
       count(*) OVER whole AS cluster_size, min(rank_2019) OVER whole AS rank_2019,
       min(rank_2020) OVER whole AS rank_2020, min(rank_2021) OVER whole AS rank_2021
FROM members
JOIN rank_sheet USING (row_id)
WINDOW whole AS (PARTITION BY cluster_id)
