-- The rows below the header of every grid on the ranking pages.
SELECT edition, page, grid_id, cells[1] AS header, unnest(cells[2:]) AS entry,
       generate_subscripts(cells[2:], 1)::INT AS row_no
FROM report_grids
WHERE edition = 2019 AND page BETWEEN 134 AND 148
   OR edition = 2020 AND page BETWEEN 23 AND 33
   OR edition = 2021 AND page BETWEEN 31 AND 40
