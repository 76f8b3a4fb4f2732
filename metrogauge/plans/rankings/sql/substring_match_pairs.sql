-- By brute force: every long enough run of a donor is looked for in every name of its state.
WITH sheet AS (
    SELECT * FROM {{split_sheet_names}}
), runs AS (
    SELECT row_id, state, size,
           substr(metro_name, unnest(generate_series(1, length(metro_name) - size + 1)), size)
               AS run
    FROM (SELECT *, unnest(generate_series(5, length(metro_name))) AS size FROM sheet)
    WHERE 2 * size > length(metro_name)
)
SELECT r.row_id AS receiver_id, d.row_id AS donor_id, r.state, max(size)::INT AS shared_length
FROM sheet r
JOIN runs d ON r.state IS NOT DISTINCT FROM d.state AND r.row_id <> d.row_id
WHERE contains(r.metro_name, d.run)
GROUP BY ALL
