SELECT edition, grid_id, row_no, cleaned[1] AS metro_name,
       if(regexp_full_match(cleaned[2], '[0-9]{1,9}'), cleaned[2], NULL)::INT AS overall_rank
FROM (
    SELECT *, [regexp_replace(cell, '[\n -]', '', 'g') FOR cell IN entry] AS cleaned
    FROM {{ranking_page_rows}}
)
WHERE header[1] = '' AND header[2] IN (e'Overall\nRanking', e'OVERALL\nRANKING')
