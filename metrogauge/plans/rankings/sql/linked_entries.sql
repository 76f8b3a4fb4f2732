-- The ranked rows of all editions that resemble a metro of their state, with its code and score.
WITH entries AS (
    SELECT * FROM {{edition_ranks}} WHERE overall_rank IS NOT NULL
), pairs AS (
    SELECT e.metro_name AS name_a, m.metro_name AS name_b, cbsa_code
    FROM (SELECT DISTINCT metro_name FROM entries WHERE contains(metro_name, ',')) e
    JOIN {{metro_names}} m
      ON contains(m.metro_name, ',')
     AND regexp_replace(split_part(e.metro_name, ',', -1), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')
       = regexp_replace(split_part(m.metro_name, ',', -1), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')
), best AS (
    SELECT name_a AS metro_name, cbsa_code, score
    FROM {{weighted_scores}}
    WHERE score >= 90
    QUALIFY row_number() OVER (PARTITION BY name_a ORDER BY score DESC, cbsa_code) = 1
)
SELECT * FROM entries JOIN best USING (metro_name)
