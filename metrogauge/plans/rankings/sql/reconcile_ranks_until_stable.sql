-- Each step of the recursion is the whole sheet after one more pass.
WITH RECURSIVE pairs AS MATERIALIZED (
    SELECT * FROM {{substring_match_pairs}}
), passes AS (
    SELECT 0 AS step, row_id, metro_name, rank_2019, rank_2020, rank_2021, 0 AS last_round
    FROM rank_sheet
    UNION ALL
    SELECT step + 1, row_id, metro_name, a, b, c,
           if(list_count([a, b, c]) > had, step + 1, last_round)
    FROM (
        SELECT r.step, r.row_id, r.metro_name, r.last_round,
               coalesce(max(r.rank_2019), arg_max(d.rank_2019, d.row_id)) AS a,
               coalesce(max(r.rank_2020), arg_max(d.rank_2020, d.row_id)) AS b,
               coalesce(max(r.rank_2021), arg_max(d.rank_2021, d.row_id)) AS c,
               max(list_count([r.rank_2019, r.rank_2020, r.rank_2021])) AS had
        FROM passes r
        LEFT JOIN pairs ON r.row_id = receiver_id
        LEFT JOIN passes d ON d.row_id = donor_id
        GROUP BY r.step, r.row_id, r.metro_name, r.last_round
    )
    QUALIFY bool_or(list_count([a, b, c]) > had) OVER ()
)
SELECT * EXCLUDE (step)
FROM passes
QUALIFY step = max(step) OVER ()
