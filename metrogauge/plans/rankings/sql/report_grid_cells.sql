SELECT edition, page, grid_id, row_no, column_no, header[column_no] AS heading,
       regexp_replace(entry[column_no], '[\n -]', '', 'g') AS value
FROM (SELECT *, generate_subscripts(header, 1)::INT AS column_no FROM {{ranking_page_rows}})
