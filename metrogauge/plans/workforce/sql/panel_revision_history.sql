WITH settled AS (
    SELECT struct_pack(geography, industry, year, quarter, firmage_label, education_label) AS cell,
           make_timestamp(epoch_us(released_at)) AS valid_from, emp
    FROM workforce_panel
    QUALIFY row_number() OVER (PARTITION BY cell, released_at ORDER BY row_id DESC) = 1
), starts AS (
    SELECT *
    FROM settled
    WINDOW releases AS (PARTITION BY cell ORDER BY valid_from)
    QUALIFY row_number() OVER releases = 1 OR emp IS DISTINCT FROM lag(emp) OVER releases
)
SELECT cell.*, (row_number() OVER versions)::INT AS version, emp, valid_from,
       lead(valid_from) OVER versions AS valid_to
FROM starts
WINDOW versions AS (PARTITION BY cell ORDER BY valid_from)
