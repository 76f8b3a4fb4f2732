SELECT row_number() OVER (ORDER BY min(row_id)) AS position, metro_name,
       min(row_id) AS first_row_id, count(*) AS occurrences
FROM rank_sheet
GROUP BY metro_name
