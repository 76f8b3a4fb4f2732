-- The numbered history takes the place of the rank sheet in the statements that are included.
WITH rank_sheet AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY rank_2019, rank_2020, rank_2021, metro_name) AS row_id, *
    FROM {{rank_history}}
), offers AS (
    SELECT receiver_id AS row_id, arg_max(rank_2019, donor_id) AS a,
           arg_max(rank_2020, donor_id) AS b, arg_max(rank_2021, donor_id) AS c
    FROM {{substring_match_pairs}} JOIN rank_sheet ON row_id = donor_id
    GROUP BY receiver_id
)
SELECT row_id AS position, metro_name, coalesce(r.rank_2019, a) AS rank_2019,
       coalesce(r.rank_2020, b) AS rank_2020, coalesce(r.rank_2021, c) AS rank_2021,
       (r.rank_2019 IS NULL AND a IS NOT NULL)::INT + (r.rank_2020 IS NULL AND b IS NOT NULL)::INT
           + (r.rank_2021 IS NULL AND c IS NOT NULL)::INT AS filled,
       row_id NOT IN (SELECT row_id FROM {{reconcile_ranks}}) AS dropped
FROM rank_sheet r LEFT JOIN offers USING (row_id)
