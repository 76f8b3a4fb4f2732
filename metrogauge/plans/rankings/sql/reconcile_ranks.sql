WITH pairs AS (
    SELECT * FROM {{substring_match_pairs}}
), donors AS (
    SELECT donor_id
    FROM pairs
    JOIN rank_sheet r ON r.row_id = receiver_id
    JOIN rank_sheet d ON d.row_id = donor_id
    WHERE r.rank_2019 IS NULL AND d.rank_2019 IS NOT NULL
       OR r.rank_2020 IS NULL AND d.rank_2020 IS NOT NULL
       OR r.rank_2021 IS NULL AND d.rank_2021 IS NOT NULL
)
SELECT r.row_id, r.metro_name,
       coalesce(max(r.rank_2019), arg_max(d.rank_2019, d.row_id)) AS rank_2019,
       coalesce(max(r.rank_2020), arg_max(d.rank_2020, d.row_id)) AS rank_2020,
       coalesce(max(r.rank_2021), arg_max(d.rank_2021, d.row_id)) AS rank_2021
FROM rank_sheet r
LEFT JOIN pairs ON r.row_id = receiver_id
LEFT JOIN rank_sheet d ON d.row_id = donor_id
WHERE r.row_id NOT IN (SELECT donor_id FROM donors)
GROUP BY r.row_id, r.metro_name
