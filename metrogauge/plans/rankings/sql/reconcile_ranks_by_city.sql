WITH completed AS (
    SELECT r.row_id, r.metro_name,
           coalesce(max(r.rank_2019), arg_max(d.rank_2019, d.row_id)) AS rank_2019,
           coalesce(max(r.rank_2020), arg_max(d.rank_2020, d.row_id)) AS rank_2020,
           coalesce(max(r.rank_2021), arg_max(d.rank_2021, d.row_id)) AS rank_2021,
           max(list_count([r.rank_2019, r.rank_2020, r.rank_2021])) AS had
    FROM rank_sheet r
    LEFT JOIN {{city_match_pairs}} ON r.row_id = receiver_id
    LEFT JOIN rank_sheet d ON d.row_id = donor_id
    GROUP BY r.row_id, r.metro_name
)
SELECT * EXCLUDE (had), (list_count([rank_2019, rank_2020, rank_2021]) - had)::INT AS filled
FROM completed
