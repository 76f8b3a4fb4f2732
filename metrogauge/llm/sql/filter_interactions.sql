-- By brute force: every kind of document goes through every order of the filters.
WITH texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), judged AS (
    SELECT part,
           concat(if(len(words) < 200, 'A', ''),
                  if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
                  if(100 * len(regexp_extract_all(body, '[A-Z]')) > 2 * length(body), 'C', ''),
                  if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
                  if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS failed,
           doc_id IN (SELECT doc_id FROM labels WHERE quality = 1) AS good,
           doc_id IN (SELECT doc_id FROM labels WHERE toxic = 1) AS toxic
    FROM texts
), kinds AS (
    SELECT *, count(*) AS documents FROM judged GROUP BY ALL
), letters AS (
    SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter
), steps AS (
    SELECT a.letter || b.letter || c.letter || d.letter || e.letter AS filter_order,
           step::INT AS step, filter_order[step] AS letter
    FROM letters a, letters b, letters c, letters d, letters e, range(1, 6) numbers(step)
    WHERE len(list_distinct([a.letter, b.letter, c.letter, d.letter, e.letter])) = 5
), fates AS (
    SELECT *, coalesce(list_min([instr(filter_order, own)
                                 FOR own IN regexp_extract_all(failed, '.')]), 6) AS removed_at
    FROM kinds, steps
), counts AS (
    SELECT part, filter_order, step, letter,
           sum(if(removed_at > step, documents, 0))::BIGINT AS kept,
           sum(if(removed_at = step, documents, 0))::BIGINT AS removed,
           sum(if(removed_at < step AND contains(failed, letter), documents, 0))::BIGINT
               AS redundant,
           sum(if(failed = letter, documents, 0))::BIGINT AS unique_fails,
           sum(if(removed_at = step AND good, documents, 0))::BIGINT AS good_lost,
           sum(if(removed_at = step AND toxic, documents, 0))::BIGINT AS toxic_lost
    FROM fates
    GROUP BY part, filter_order, step, letter
)
SELECT * EXCLUDE (letter), sum(removed) OVER (PARTITION BY part, letter)::BIGINT AS shapley
FROM counts
