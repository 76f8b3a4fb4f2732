WITH pairs AS (
    SELECT row_id, r.metro_name AS name_a, m.metro_name AS name_b, cbsa_code
    FROM {{split_sheet_names}} r
    JOIN {{metro_names}} m
      ON contains(m.metro_name, ',')
     AND r.state = regexp_replace(split_part(m.metro_name, ',', -1), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')
), best AS (
    SELECT row_id, cbsa_code, name_b AS matched_key, score
    FROM {{weighted_scores}}
    WHERE score >= 90
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY score DESC, cbsa_code, name_b) = 1
)
SELECT row_id, metro_name, cbsa_code, matched_key, score
FROM rank_sheet
LEFT JOIN best USING (row_id)
