-- By brute force: every lacking name is scored against the whole sheet.
WITH published AS (
    SELECT DISTINCT metro_name,
           trim(regexp_replace(lower(metro_name), '[^a-z0-9]+', ' ', 'g')) AS text
    FROM {{edition_ranks}}
    WHERE metro_name IS NOT NULL
), candidates AS (
    SELECT row_id, metro_name,
           trim(regexp_replace(lower(metro_name), '[^a-z0-9]+', ' ', 'g')) AS text
    FROM rank_sheet
), pairs AS (
    SELECT p.metro_name, c.metro_name AS closest_match, c.row_id,
           if(length(p.text) <= length(c.text), p.text, c.text) AS s, length(s) AS m,
           if(length(p.text) <= length(c.text), c.text, p.text) AS t, length(t) AS n
    FROM (SELECT * FROM published ANTI JOIN rank_sheet USING (metro_name)) p
    JOIN candidates c ON p.text <> '' AND c.text <> ''
), best AS (
    SELECT *, list_min([levenshtein(s, substr(t, i, m)) FOR i IN range(1, n - m + 2)]) AS edits,
           ((200 * (m - edits) + m) // (2 * m))::INT AS score
    FROM pairs
    QUALIFY row_number() OVER (PARTITION BY metro_name ORDER BY score DESC, row_id) = 1
        AND score > 0
)
SELECT metro_name, closest_match, score
FROM published
LEFT JOIN best USING (metro_name)
