WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
), written AS (
    SELECT doc_id, number, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content,
           len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS words,
           row_number() OVER (PARTITION BY doc_id ORDER BY number) AS place
    FROM lines
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
), runs AS (
    SELECT doc_id, min(number) AS first_line, max(number) AS last_line,
           string_agg(content, chr(10) ORDER BY number) AS content
    FROM written, (VALUES (1, 0), (2, 0), (2, 1), (3, 0), (3, 1), (3, 2)) AS shapes(length, step)
    GROUP BY doc_id, length, place - step
    HAVING count(*) = length AND (length = 3 OR sum(words) >= 50)
), later AS (
    FROM runs QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, first_line) > 1
), removed AS (
    SELECT DISTINCT doc_id, unnest(generate_series(first_line, last_line)) AS number, true AS gone
    FROM later
), rebuilt AS (
    SELECT doc_id, count(gone) AS lost,
           coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (gone IS NULL), '') AS text
    FROM lines LEFT JOIN removed USING (doc_id, number)
    GROUP BY doc_id
)
SELECT doc_id, rebuilt.text, coalesce(lost, 0)::INT AS n_removed_lines
FROM documents LEFT JOIN rebuilt USING (doc_id)
