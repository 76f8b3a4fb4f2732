-- The matching pairs when only the city part of names counts.
WITH sheet AS (
    SELECT *, greatest(5, length(city) // 2 + 1) AS size FROM {{split_sheet_names}}
), runs AS (
    SELECT row_id, state,
           substr(city, unnest(generate_series(1, length(city) - size + 1)), size) AS run
    FROM sheet
)
SELECT DISTINCT r.row_id AS receiver_id, d.row_id AS donor_id
FROM sheet r
JOIN runs d ON r.state IS NOT DISTINCT FROM d.state AND r.row_id <> d.row_id
WHERE contains(r.city, d.run)
