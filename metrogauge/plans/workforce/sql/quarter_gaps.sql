WITH spans AS (
    SELECT geography, industry, min([year, quarter]) AS earliest, max([year, quarter]) AS latest
    FROM workforce_panel
    GROUP BY ALL
), expected AS (
    SELECT *, unnest([1, 2, 3, 4]) AS quarter
    FROM (SELECT *, unnest(generate_series(earliest[1], latest[1])) AS year FROM spans)
)
SELECT geography, industry, year || '.' || quarter AS quarter_label,
       CASE WHEN [year, quarter] < earliest THEN 'leading'
            WHEN [year, quarter] > latest THEN 'trailing'
            ELSE 'inner' END AS place
FROM expected
ANTI JOIN workforce_panel USING (geography, industry, year, quarter)
