WITH cells AS (
    SELECT state, year,
           epoch(min(released_at)) - epoch(make_date(year, 1, 1) + to_months(3 * quarter)) AS wait,
           first(emp ORDER BY released_at, row_id) AS earliest,
           last(emp ORDER BY released_at, row_id) AS latest
    FROM {{labelled_panel}}
    WHERE state IS NOT NULL AND quarter BETWEEN 1 AND 4
    GROUP BY state, geography, industry, year, quarter, firmage_label, education_label
)
SELECT state, year, count(*) AS cells,
       count(*) FILTER (earliest IS DISTINCT FROM latest) AS revised_cells,
       avg(wait / 86400) AS days_to_release,
       100 * sum(abs(latest - earliest)) / nullif(sum(earliest) FILTER (latest IS NOT NULL), 0)
           AS revision_pct
FROM cells
GROUP BY state, year
