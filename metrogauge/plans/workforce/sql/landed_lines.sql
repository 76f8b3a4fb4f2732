-- Every non-empty line below a header, with the fields of both and whether it fits the header.
WITH texts AS (
    SELECT file_id, folder, file_name, landed_at,
           CASE folder
               WHEN 'extracts' THEN ltrim(decode(content), chr(65279))
               WHEN 'population' THEN array_to_string(
                   [chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(content), '..')],
                   '')
           END AS text
    FROM landed_files
), lines AS (
    SELECT * EXCLUDE (parts), unnest(parts) AS line, generate_subscripts(parts, 1)::INT AS line_no
    FROM (SELECT * EXCLUDE (text), regexp_split_to_array(text, '\r?\n') AS parts FROM texts)
), split AS (
    SELECT *, [nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), '')
               FOR f IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^,"])*),', 1)] AS fields
    FROM lines
)
SELECT l.*, h.fields AS header,
       len(regexp_extract_all(l.line, '"')) % 2 = 0 AND len(l.fields) = len(h.fields) AS fits
FROM split l
JOIN split h ON h.file_id = l.file_id AND h.line_no = 1
WHERE l.line_no > 1 AND l.line <> ''
